-- What became, by the extract date, of each record that was on strength 365 days before it.
SELECT
    person_id, empl_record, earlier.term AS was_term, NOT later.on_strength AS departed,
    later.on_strength AND later.tenure = 'Indeterminate' AS converted
FROM $standing_rows earlier JOIN $current_rows later USING (person_id, empl_record)
WHERE earlier.on_strength AND earlier.eff_date <= later.extract_date - 365 AND later.extract_date - 365 < earlier.ends_on
