WITH held AS (
    SELECT DISTINCT position_no::VARCHAR AS position_ref, calendar_date, true AS is_held
    FROM $record_days WHERE inside AND on_strength
), tracker_days AS (
    SELECT position_ref, branch_name, approved_date,
           unnest((SELECT list(calendar_date) FROM $calendar_days)) AS calendar_date
    FROM $approved_tracker WHERE position_ref <> ''
)
SELECT
    calendar_date, branch_name,
    count(*) FILTER (coalesce(approved_date <= calendar_date, true)) AS positions,
    count(*) FILTER (coalesce(approved_date <= calendar_date, true) AND is_held IS NULL) AS vacant,
    avg(vacant) OVER (PARTITION BY branch_name ORDER BY calendar_date ROWS 27 PRECEDING) AS vacant_avg_28
FROM tracker_days LEFT JOIN held USING (position_ref, calendar_date)
GROUP BY calendar_date, branch_name
