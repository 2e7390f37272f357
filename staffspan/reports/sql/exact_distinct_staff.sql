-- The counts that the monthly sketches estimate.
SELECT period_name, work_region, count(DISTINCT person_id) AS persons
FROM (
    SELECT person_id, work_region,
           unnest([strftime(calendar_date, '%Y-%m'), strftime(calendar_date, '%Y'), 'all']) AS period_name
    FROM $record_days WHERE inside AND on_strength
)
GROUP BY ALL
