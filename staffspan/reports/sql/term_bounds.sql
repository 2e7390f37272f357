SELECT
    person_id, qualifying_records,
    min(eff_date) FILTER (term) AS first_term_date,
    max(eff_date) FILTER (term AND reason_descr = 'End of Specified Term') AS end_date,
    min(eff_date) FILTER (reason_descr = 'Sunset Program') AS sunset_date
FROM $typed_transactions JOIN (
    SELECT person_id, count(*) AS qualifying_records FROM $current_rows
    WHERE inside AND on_strength AND term AND appt_type = 'Substantive' GROUP BY ALL
) USING (person_id)
GROUP BY ALL
