SELECT
    t.txn_id, person_id, empl_record, eff_date,
    s.txn_id AS winner_txn_id,
    t.eff_seq = s.eff_seq AS clash,
    concat_ws(
        ',',
        CASE WHEN t.appt_type IS DISTINCT FROM s.appt_type THEN 'appt_type' END,
        CASE WHEN t.empl_class IS DISTINCT FROM s.empl_class THEN 'empl_class' END,
        CASE WHEN t.in_program IS DISTINCT FROM s.in_program THEN 'in_program' END,
        CASE WHEN t.pay_status IS DISTINCT FROM s.pay_status THEN 'pay_status' END,
        CASE WHEN t.position_no IS DISTINCT FROM s.position_no THEN 'position_no' END
    ) AS changed_fields
FROM $typed_transactions t JOIN $standing_rows s USING (person_id, empl_record, eff_date)
WHERE t.txn_id <> s.txn_id
