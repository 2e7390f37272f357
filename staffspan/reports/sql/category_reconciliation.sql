SELECT
    l.person_id, l.empl_record, txn_id,
    l.category AS latest_category, d.category_program_substantive AS daily_category,
    l.sunset IS NOT NULL AS latest_sunset, d.sunset = 'T' AS daily_sunset,
    latest_category = daily_category AND latest_sunset = daily_sunset AS agrees
FROM $latest_categories l JOIN $labelled_days d USING (txn_id)
WHERE calendar_date = extract_date
