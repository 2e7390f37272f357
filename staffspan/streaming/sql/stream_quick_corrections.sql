WITH c AS $typed_changes
SELECT
    a.change_id AS insert_change_id, b.change_id, txn_id, b.change_kind,
    (epoch_us(b.changed_at) - epoch_us(a.changed_at)) // 1000000 AS seconds_later,
    a.eff_date IS DISTINCT FROM b.eff_date AS date_moved
FROM c a JOIN c b USING (txn_id)
WHERE a.change_kind = 'insert' AND b.change_kind <> 'insert' AND b.change_id > a.change_id
  AND b.changed_at BETWEEN a.changed_at AND a.changed_at + INTERVAL 24 HOUR
