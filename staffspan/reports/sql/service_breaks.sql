WITH states AS (SELECT * FROM $service_walk WHERE allowed_gap = 60)
SELECT
    person_id,
    (row_number() OVER (PARTITION BY person_id ORDER BY step))::INT AS break_no,
    found.since AS break_date, found.cause AS cause, return_date,
    (return_date - found.since)::INT AS gap_days,
    coalesce(return_date - found.since > 60, false) AS restarted
FROM (
    SELECT person_id, step, closed_break AS found, eff_date AS return_date FROM states
    UNION ALL
    SELECT person_id, step + 1, open_break, NULL FROM states WHERE is_final
)
WHERE found IS NOT NULL
