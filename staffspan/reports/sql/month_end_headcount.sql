SELECT
    calendar_date AS month_end,
    ['region_tenure', 'region', 'tenure', 'total'][grouping(work_region, tenure) + 1] AS grain,
    work_region, tenure, count(*) AS records, count(DISTINCT person_id) AS persons
FROM $record_days
WHERE inside AND on_strength AND calendar_date = last_day(calendar_date)
GROUP BY calendar_date, CUBE (work_region, tenure)
