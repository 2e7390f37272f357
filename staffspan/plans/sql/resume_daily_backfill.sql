SELECT
    date_trunc('month', calendar_date)::DATE AS month_start, count(*) AS day_rows,
    count(DISTINCT person_id) AS persons,
    count(*) FILTER (category_current_status = 'Sunset Term') AS sunset_term_rows
FROM $labelled_days
GROUP BY 1
