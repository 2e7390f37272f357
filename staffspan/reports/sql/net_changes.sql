WITH compared AS (
    SELECT
        txn_id, coalesce(b.person_id, a.person_id) AS person_id,
        CASE WHEN a.txn_id IS NULL THEN 'added' WHEN b.txn_id IS NULL THEN 'removed' ELSE 'altered' END AS effect,
        if(effect = 'altered', concat_ws(',',
            if(a.person_id IS DISTINCT FROM b.person_id, 'person_id', NULL),
            if(a.empl_record IS DISTINCT FROM b.empl_record, 'empl_record', NULL),
            if(a.eff_date IS DISTINCT FROM b.eff_date, 'eff_date', NULL),
            if(a.eff_seq IS DISTINCT FROM b.eff_seq, 'eff_seq', NULL),
            if(a.in_program IS DISTINCT FROM b.in_program, 'in_program', NULL),
            if(a.reason_descr IS DISTINCT FROM b.reason_descr, 'reason_descr', NULL),
            if(a.appt_type IS DISTINCT FROM b.appt_type, 'appt_type', NULL),
            if(a.empl_class IS DISTINCT FROM b.empl_class, 'empl_class', NULL),
            if(a.pay_status IS DISTINCT FROM b.pay_status, 'pay_status', NULL),
            if(a.position_no IS DISTINCT FROM b.position_no, 'position_no', NULL),
            if(a.work_region IS DISTINCT FROM b.work_region, 'work_region', NULL),
            if(a.weekly_hours IS DISTINCT FROM b.weekly_hours, 'weekly_hours', NULL),
            if(a.entered_on IS DISTINCT FROM b.entered_on, 'entered_on', NULL),
            if(a.remarks IS DISTINCT FROM b.remarks, 'remarks', NULL)
        ), NULL) AS changed_fields
    FROM (SELECT DISTINCT * FROM hr_transactions) a FULL JOIN $merge_updates b USING (txn_id)
)
SELECT * FROM compared WHERE changed_fields IS DISTINCT FROM ''
