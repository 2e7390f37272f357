SELECT
    fiscal_year, work_region, count(*) AS paid_days,
    sum(coalesce(weekly_hours, 37.5))::DOUBLE / 37.5
        / (make_date(fiscal_year + 1, 4, 1) - make_date(fiscal_year, 4, 1)) AS person_years
FROM (
    SELECT *, (year(calendar_date) - if(month(calendar_date) < 4, 1, 0))::INT AS fiscal_year
    FROM $record_days WHERE inside AND pay_status IN ('Active', 'Leave With Pay')
)
GROUP BY fiscal_year, work_region
