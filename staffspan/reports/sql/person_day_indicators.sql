SELECT
    person_id, empl_record, calendar_date, txn_id,
    substantive_indicator, substantive_old_indicator, secondment_indicator
FROM $labelled_days
