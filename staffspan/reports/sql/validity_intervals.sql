SELECT
    person_id, empl_record, eff_date, next_eff_date, txn_id, pay_status, position_no,
    count(calendar_date)::INT AS calendar_days
FROM $standing_rows LEFT JOIN $calendar_days ON eff_date <= calendar_date AND calendar_date < ends_on
GROUP BY ALL
