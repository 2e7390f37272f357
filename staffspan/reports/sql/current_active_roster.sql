SELECT
    person_id, empl_record, txn_id, eff_date, next_eff_date, position_no, work_region,
    category_current_status AS category
FROM $labelled_days
WHERE calendar_date = extract_date AND inside AND pay_status = 'Active'
