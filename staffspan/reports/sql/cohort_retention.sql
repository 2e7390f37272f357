WITH serving AS (SELECT * FROM $standing_rows WHERE inside AND on_strength),
checks AS (
    SELECT *, (entry + to_months(months_after))::DATE AS check_day
    FROM (
        SELECT person_id, extract_date, min(eff_date) AS entry, unnest([3, 6, 12, 24, 36]) AS months_after
        FROM serving GROUP BY person_id, extract_date
    )
)
SELECT
    date_trunc('quarter', entry)::DATE AS cohort_start, months_after,
    count(DISTINCT c.person_id) AS observed, count(DISTINCT s.person_id) AS retained,
    retained / observed AS rate
FROM checks c LEFT JOIN serving s ON s.person_id = c.person_id AND eff_date <= check_day AND check_day < ends_on
WHERE entry >= DATE '2021-01-01' AND check_day <= c.extract_date
GROUP BY 1, 2
