WITH held AS MATERIALIZED (
    SELECT position_no::VARCHAR AS position_ref, eff_date, ends_on, next_eff_date, extract_date
    FROM $standing_rows WHERE inside AND on_strength AND ends_on > extract_date
), gaps AS (
    -- A position can only fall vacant on a day on which one of its holders' rows ends.
    SELECT position_ref, min(next_eff_date) AS first_gap FROM held ending
    WHERE NOT EXISTS (
        SELECT 1 FROM held other
        WHERE other.position_ref = ending.position_ref
            AND other.eff_date <= ending.ends_on AND ending.ends_on < other.ends_on
    )
    GROUP BY 1
), present AS (
    SELECT position_ref, bool_or(eff_date <= extract_date) AS staffed, if(staffed, first_gap, NULL) AS vacant_from
    FROM held JOIN gaps USING (position_ref) GROUP BY position_ref, first_gap
)
SELECT
    pn_id,
    CASE WHEN vacant_from IS NOT NULL THEN 'falls_vacant' WHEN staffed THEN 'stays_staffed'
         WHEN NOT staffed THEN 'being_filled' ELSE 'stays_vacant' END AS outlook,
    vacant_from,
    (
        SELECT min(eff_date) FROM held
        WHERE held.position_ref = present.position_ref AND (NOT staffed OR eff_date > vacant_from)
    ) AS filled_on
FROM position_tracker LEFT JOIN present USING (position_ref)
WHERE position_tracker.position_ref <> ''
