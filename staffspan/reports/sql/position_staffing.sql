SELECT
    pn_id,
    if(position_ref <> '', 'created', 'planned') AS position_created,
    if(count(txn_id) > 0, 'staffed', 'vacant') AS position_staffed,
    count(txn_id) AS holders,
    count(*) FILTER (pay_status = 'Active') AS active_holders,
    count(*) FILTER (appt_type = 'Substantive') AS substantive_holders
FROM position_tracker LEFT JOIN $current_rows ON position_no::VARCHAR = position_ref AND inside AND on_strength
GROUP BY pn_id, position_ref
