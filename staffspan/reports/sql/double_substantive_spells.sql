SELECT person_id, min(calendar_date) AS first_day, max(calendar_date) AS last_day, max(jobs) AS peak_records
FROM (
    SELECT
        person_id, calendar_date, count(*) AS jobs,
        calendar_date - (row_number() OVER (PARTITION BY person_id ORDER BY calendar_date))::INT AS run
    FROM $record_days WHERE on_strength AND appt_type = 'Substantive'
    GROUP BY person_id, calendar_date HAVING count(*) >= 2
)
GROUP BY person_id, run
