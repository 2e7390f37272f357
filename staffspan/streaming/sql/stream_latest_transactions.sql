WITH merged AS $merged_at_cutoff
SELECT person_id, empl_record, txn_id, eff_date, appt_type, empl_class, pay_status, position_no
FROM (WITH hr_transactions AS (SELECT * FROM merged) SELECT * FROM $current_rows)
WHERE inside
