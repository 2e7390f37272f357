WITH t AS $typed_transactions
SELECT
    txn_id, person_id, eff_date, sunset_date,
    if(eff_date >= sunset_date, 'T', 'F') AS sunset,
    if(appt_type = 'Substantive', 1, 0) AS substantive_old,
    if(appt_type = 'Substantive', if(inside, 2, 1), 0) AS substantive,
    if(appt_type = 'Secondment In', 1, 0) AS secondment
FROM t LEFT JOIN (
    SELECT person_id, in_program, min(eff_date) AS sunset_date
    FROM t WHERE reason_descr = 'Sunset Program' GROUP BY ALL
) USING (person_id, in_program)
