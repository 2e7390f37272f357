SELECT
    calendar_date, category_current_status AS category, count(*) AS records,
    count(DISTINCT person_id) FILTER (inside AND pay_status = 'Active') AS active_persons
FROM $labelled_days
GROUP BY ALL
