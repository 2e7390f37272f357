-- Each record's row in force on the extract date.
SELECT * FROM $standing_rows WHERE eff_date <= extract_date AND extract_date < ends_on
