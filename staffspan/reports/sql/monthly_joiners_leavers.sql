WITH days AS (SELECT * FROM $calendar_days UNION ALL SELECT DATE '2020-12-31'),
present AS (
    SELECT DISTINCT person_id, calendar_date
    FROM $standing_rows JOIN days ON eff_date <= calendar_date AND calendar_date < ends_on
    WHERE inside AND on_strength
), compared AS (
    SELECT calendar_date, today, yesterday
    FROM (SELECT *, true AS today FROM present)
    FULL JOIN (SELECT person_id, calendar_date + 1 AS calendar_date, true AS yesterday FROM present)
        USING (person_id, calendar_date)
)
SELECT
    date_trunc('month', calendar_date)::DATE AS month_start,
    count(yesterday) FILTER (day(calendar_date) = 1) AS opening,
    count(today) FILTER (yesterday IS NULL) AS joins,
    count(yesterday) FILTER (today IS NULL) AS exits,
    count(today) FILTER (calendar_date = last_day(calendar_date)) AS closing
FROM $calendar_days LEFT JOIN compared USING (calendar_date)
GROUP BY 1
