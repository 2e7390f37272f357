SELECT
    person_id, empl_record, eff_date AS start_date, pay_status AS leave_kind,
    lead(eff_date) OVER record AS ended_on,
    lead(pay_status) OVER record AS next_status,
    (coalesce(lead(eff_date) OVER record, extract_date + 1) - eff_date)::INT AS leave_days
FROM (
    SELECT * FROM $standing_rows WHERE eff_date <= extract_date
    QUALIFY pay_status IS DISTINCT FROM lag(pay_status) OVER (PARTITION BY person_id, empl_record ORDER BY eff_date)
)
WINDOW record AS (PARTITION BY person_id, empl_record ORDER BY eff_date)
QUALIFY pay_status IN ('Leave of Absence', 'Leave With Pay')
