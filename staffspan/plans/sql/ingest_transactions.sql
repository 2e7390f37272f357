SELECT
    txn_id, person_id, empl_record, raw_date, eff_date, position_no::VARCHAR AS position_text,
    CASE WHEN coalesce(raw_date, '') = '' THEN 'missing_date'
         WHEN eff_date IS NULL THEN 'bad_date'
         ELSE 'loaded' END AS outcome,
    copies
FROM $typed_transactions JOIN (SELECT txn_id, count(*) AS copies FROM hr_transactions GROUP BY 1) USING (txn_id)
