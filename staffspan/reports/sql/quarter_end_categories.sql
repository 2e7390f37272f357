WITH latest AS (
    SELECT
        *, calendar_date AS quarter_end,
        bool_or(appt_type = 'Substantive') OVER (PARTITION BY person_id, calendar_date) AS program_sub
    FROM $record_days
    WHERE inside AND calendar_date <= extract_date
      AND date_trunc('quarter', calendar_date + 1) = calendar_date + 1
), notices AS (
    SELECT person_id, min(eff_date) AS notified_on FROM $typed_transactions
    WHERE inside AND reason_descr = 'Sunset Program' GROUP BY ALL
)
SELECT
    quarter_end,
    CASE WHEN program_sub AND term THEN if(notified_on <= quarter_end, 'Sunset Term', 'Term')
         WHEN program_sub AND empl_class = 'Indeterminate' THEN 'Indeterminate'
         ELSE 'Acting/assignment in program, not program Substantive' END AS category,
    count(*) AS records,
    count(*) FILTER (on_strength) AS on_strength_records,
    count(DISTINCT person_id) FILTER (on_strength) AS on_strength_persons
FROM latest LEFT JOIN notices USING (person_id)
GROUP BY ALL
