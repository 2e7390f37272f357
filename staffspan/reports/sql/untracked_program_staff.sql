SELECT
    person_id, empl_record, txn_id, position_no, min(near.pn_id) AS near_pn_id,
    CASE WHEN position_no IS NULL THEN 'no_position'
         WHEN near_pn_id IS NOT NULL THEN 'mistyped'
         ELSE 'not_tracked' END AS cause
FROM $current_rows
ANTI JOIN position_tracker same ON same.position_ref = position_no::VARCHAR
LEFT JOIN position_tracker near ON ltrim(regexp_extract(near.position_ref, '[0-9]+'), '0') = position_no::VARCHAR
WHERE inside AND on_strength
GROUP BY person_id, empl_record, txn_id, position_no
