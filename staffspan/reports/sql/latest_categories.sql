WITH latest AS (SELECT * FROM $current_rows WHERE inside)
SELECT
    person_id, empl_record, txn_id, eff_date, appt_type, empl_class, pay_status, position_no,
    program_sub, sunset,
    CASE WHEN program_sub = 'y' AND term THEN if(sunset = 'y', 'Sunset Term', 'Term')
         WHEN program_sub = 'y' AND empl_class = 'Indeterminate' THEN 'Indeterminate'
         ELSE 'Acting/assignment in program, not program Substantive' END AS category
FROM latest
LEFT JOIN (
    SELECT DISTINCT person_id, 'y' AS program_sub FROM latest WHERE appt_type = 'Substantive'
) USING (person_id)
LEFT JOIN (
    SELECT DISTINCT person_id, 'y' AS sunset FROM $typed_transactions
    WHERE inside AND reason_descr = 'Sunset Program' AND eff_date <= extract_date
) USING (person_id)
