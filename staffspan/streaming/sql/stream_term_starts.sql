WITH merged AS $merged_at_cutoff
SELECT later.*, earlier.start_date AS previous_start_date
FROM (WITH hr_transactions AS (SELECT * FROM merged) SELECT * FROM $continuous_term_start) later
LEFT JOIN $continuous_term_start earlier USING (person_id)
