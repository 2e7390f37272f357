SELECT
    person_id,
    avg(inside::INT) AS program_share,
    avg(term::INT) AS term_share,
    avg((pay_status <> 'Active')::INT) AS leave_share,
    avg((appt_type IS NOT DISTINCT FROM 'Substantive')::INT) AS substantive_share
FROM $record_days WHERE on_strength AND calendar_date <= extract_date
GROUP BY person_id
