WITH s AS (SELECT *, inside AND on_strength AS serves FROM $standing_rows)
SELECT
    n.person_id, n.empl_record, n.eff_date, n.txn_id,
    CASE WHEN n.serves AND p.serves THEN 'stays'
         WHEN n.serves THEN 'arrival'
         WHEN n.reason_descr = 'End of Specified Term' THEN 'term_end'
         ELSE 'departure' END AS effect,
    (n.eff_date - n.extract_date)::INT AS days_ahead,
    n.position_no, p.position_no AS previous_position_no
FROM s n LEFT JOIN s p
    ON p.person_id = n.person_id AND p.empl_record = n.empl_record AND p.next_eff_date = n.eff_date
WHERE n.eff_date > n.extract_date AND (n.serves OR p.serves)
