-- A term row belongs to a conversion if no other kind of row lies between the two.
WITH s AS (SELECT * FROM $standing_rows WHERE eff_date <= extract_date)
SELECT
    c.person_id, c.empl_record, c.eff_date AS converted_on, c.in_program,
    min(t.eff_date) AS term_since,
    (c.eff_date - min(t.eff_date))::INT AS term_days,
    count(*) FILTER (t.reason_descr = 'Extension') AS extensions,
    count(*) FILTER (t.reason_descr = 'Sunset Program') > 0 AS had_sunset
FROM s c JOIN s t ON t.person_id = c.person_id AND t.empl_record = c.empl_record AND t.eff_date < c.eff_date
WHERE c.on_strength AND c.empl_class = 'Indeterminate' AND NOT EXISTS (
    SELECT 1 FROM s x
    WHERE x.person_id = c.person_id AND x.empl_record = c.empl_record
      AND x.eff_date >= t.eff_date AND x.eff_date < c.eff_date AND NOT (x.on_strength AND x.term)
)
GROUP BY c.person_id, c.empl_record, c.eff_date, c.in_program
