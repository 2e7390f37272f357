SELECT
    pn_id, approved_date,
    min(greatest(eff_date, approved_date)) FILTER (txn_id IS NOT NULL) AS filled_on,
    (coalesce(filled_on, pulled_on) - approved_date)::INT AS days_open
FROM (SELECT *, (SELECT max(data_update_date) FROM hr_transactions) AS pulled_on FROM $approved_tracker)
LEFT JOIN (SELECT * FROM $standing_rows WHERE inside AND on_strength AND eff_date <= extract_date)
    ON position_no::VARCHAR = position_ref AND ends_on > approved_date
WHERE position_ref <> '' AND approved_date <= pulled_on
GROUP BY pn_id, approved_date, pulled_on
