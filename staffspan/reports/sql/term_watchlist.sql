SELECT
    person_id, start_date,
    (start_date + INTERVAL 36 MONTH)::DATE AS threshold_date,
    (threshold_date - extract_date)::INT AS days_left,
    CASE WHEN sunset_date < threshold_date THEN 'paused'
         WHEN days_left <= 0 THEN 'reached'
         WHEN end_date > extract_date AND end_date < threshold_date THEN 'ends_first'
         WHEN days_left <= 365 THEN 'due'
         ELSE 'later' END AS status
FROM (SELECT *, (SELECT max(data_update_date) FROM hr_transactions) AS extract_date FROM $continuous_term_start)
