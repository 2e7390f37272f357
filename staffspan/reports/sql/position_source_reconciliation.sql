SELECT
    *, tracker_rows > 0 AND list_rows > 0 AND transactions > 0 AS in_all, tracker_rows * list_rows > 1 AS multiplies
FROM (
    SELECT
        position_text, coalesce(k.n, 0) AS tracker_rows, coalesce(l.n, 0) AS list_rows,
        coalesce(l.versions, 0) AS list_versions, coalesce(t.n, 0) AS transactions
    FROM (SELECT position_ref AS position_text, count(*) AS n FROM position_tracker GROUP BY 1) k
    FULL JOIN (
        SELECT substr(position_code, 3, 100) AS position_text, count(*) AS n, count(DISTINCT listed) AS versions
        FROM position_list listed GROUP BY 1
    ) l USING (position_text)
    FULL JOIN (
        SELECT position_no::VARCHAR AS position_text, count(DISTINCT txn_id) AS n FROM hr_transactions GROUP BY 1
    ) t USING (position_text)
)
WHERE position_text <> ''
