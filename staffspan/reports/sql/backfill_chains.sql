WITH RECURSIVE jobs AS (SELECT * FROM $current_rows WHERE on_strength),
actors AS MATERIALIZED (
    SELECT txn_id, person_id, position_no, home_position_no
    FROM jobs LEFT JOIN (
        SELECT person_id, first(position_no ORDER BY empl_record) AS home_position_no
        FROM jobs WHERE appt_type = 'Substantive' GROUP BY 1
    ) USING (person_id)
    WHERE appt_type IN ('Acting', 'Assignment')
), links AS MATERIALIZED (
    SELECT a.txn_id AS away, b.txn_id AS filling
    FROM actors a JOIN actors b ON b.position_no = a.home_position_no AND b.person_id <> a.person_id
), routes AS (
    SELECT txn_id, txn_id AS head_txn_id, 0 AS depth FROM actors ANTI JOIN links ON filling = txn_id
    UNION
    SELECT filling, head_txn_id, depth + 1 FROM routes JOIN links ON away = txn_id
    WHERE depth < (SELECT count(*) FROM actors)
)
SELECT * FROM actors LEFT JOIN routes USING (txn_id)
QUALIFY row_number() OVER (PARTITION BY txn_id ORDER BY depth, head_txn_id) = 1
