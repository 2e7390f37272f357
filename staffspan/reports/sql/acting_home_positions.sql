WITH s AS (SELECT * FROM $standing_rows WHERE on_strength)
SELECT
    a.txn_id, a.person_id, a.empl_record, a.eff_date, a.position_no,
    h.empl_record AS home_record, h.position_no AS home_position_no,
    CASE WHEN h.txn_id IS NULL THEN 'no_home'
         WHEN a.inside AND h.inside THEN 'within'
         WHEN a.inside THEN 'borrowed'
         WHEN h.inside THEN 'lent'
         ELSE 'outside' END AS movement
FROM s a LEFT JOIN s h
    ON h.person_id = a.person_id AND h.empl_record <> a.empl_record AND h.appt_type = 'Substantive'
   AND h.eff_date <= a.eff_date AND a.eff_date < h.ends_on
WHERE a.appt_type IN ('Acting', 'Assignment', 'Secondment In')
QUALIFY row_number() OVER (PARTITION BY a.txn_id ORDER BY h.empl_record) = 1
