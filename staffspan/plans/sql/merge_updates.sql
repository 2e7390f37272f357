SELECT * EXCLUDE (change_kind, changed_at)
FROM (SELECT * FROM hr_transactions UNION ALL BY NAME SELECT * FROM hr_updates)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY change_id DESC NULLS LAST) = 1
    AND change_kind IS DISTINCT FROM 'delete'
