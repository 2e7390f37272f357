SELECT
    person_id, allowed_gap, start_date, accumulated_months,
    (max(start_date) FILTER (allowed_gap = 60) OVER (PARTITION BY person_id) - start_date)::INT AS days_gained
FROM $service_months
