SELECT person_id, empl_record, txn_id, eff_date, position_no, empl_class
FROM $current_rows now
WHERE inside AND on_strength AND term AND NOT EXISTS (
    SELECT 1 FROM $standing_rows later
    WHERE later.person_id = now.person_id AND later.empl_record = now.empl_record
        AND later.eff_date > now.eff_date AND NOT (later.inside AND later.on_strength AND later.term)
)
