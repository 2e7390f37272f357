WITH held AS (
    SELECT position_no, calendar_date, count(*) AS holders
    FROM $record_days WHERE on_strength AND position_no IS NOT NULL GROUP BY ALL
), every_day AS (
    SELECT position_no, calendar_date, coalesce(holders, 0) AS holders
    FROM (SELECT position_no, min(calendar_date) AS since FROM held GROUP BY ALL)
    JOIN $calendar_days ON calendar_date >= since
    LEFT JOIN held USING (position_no, calendar_date)
)
SELECT
    position_no, min(calendar_date) AS first_day, max(calendar_date) AS last_day, holders,
    CASE holders WHEN 0 THEN 'vacant' WHEN 1 THEN 'single' ELSE 'double_banked' END AS occupancy
FROM (
    SELECT *, calendar_date - (row_number() OVER (PARTITION BY position_no, holders ORDER BY calendar_date))::INT AS run
    FROM every_day
)
GROUP BY position_no, holders, run
