SELECT
    change_id, change_kind, changed_at, txn_id, person_id, eff_date,
    if(eff_date IS NULL AND change_kind <> 'delete', 'quarantined', 'landed') AS outcome,
    (data_update_date - changed_at::DATE)::INT AS delay_days
FROM $typed_changes
