WITH merged AS $merged_at_cutoff
SELECT
    pn_id, earlier.holders AS holders_before, later.holders AS holders_now,
    CASE WHEN holders_before = 0 AND holders_now > 0 THEN 'filled'
         WHEN holders_before > 0 AND holders_now = 0 THEN 'vacated'
         ELSE 'unchanged' END AS movement
FROM $position_staffing earlier
JOIN (WITH hr_transactions AS (SELECT * FROM merged) SELECT * FROM $position_staffing) later USING (pn_id)
