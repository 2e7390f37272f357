SELECT
    person_id, empl_record, min(calendar_date) AS first_day, max(calendar_date) AS last_day,
    category_current_status AS category, pay_status, count(*)::INT AS day_count
FROM (
    SELECT *, calendar_date - (row_number() OVER (
        PARTITION BY person_id, empl_record, category_current_status, pay_status ORDER BY calendar_date
    ))::INT AS run
    FROM $labelled_days
)
GROUP BY person_id, empl_record, category_current_status, pay_status, run
