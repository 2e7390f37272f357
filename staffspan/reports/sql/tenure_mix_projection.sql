WITH RECURSIVE month_ends AS (
    SELECT
        range::INT AS months_back,
        (date_trunc('month', (SELECT max(data_update_date) FROM hr_transactions) + 1)
            - to_months(range::INT))::DATE - 1 AS month_end
    FROM range(13)
), seen AS (
    SELECT
        person_id, empl_record, months_back,
        CASE WHEN NOT on_strength THEN 'Off' WHEN NOT inside THEN 'Outside' ELSE tenure END AS state
    FROM $standing_rows JOIN month_ends ON eff_date <= month_end AND month_end < ends_on
), names AS (
    SELECT ['Off', 'Outside', 'Term', 'Indeterminate', 'Other'] AS states, unnest(states) AS state
), moves AS (
    SELECT a.state, b.state AS later, count(*) AS n
    FROM seen a JOIN seen b
        ON a.person_id = b.person_id AND a.empl_record = b.empl_record AND a.months_back = b.months_back + 1
    GROUP BY ALL
), rates AS MATERIALIZED (
    SELECT state, later, coalesce(coalesce(n, 0) / sum(n) OVER (PARTITION BY state), (state = later)::INT) AS rate
    FROM (SELECT state, unnest(states) AS later FROM names) LEFT JOIN moves USING (state, later)
), chain AS (
    SELECT 0 AS months_ahead, names.state, count(person_id)::DOUBLE AS expected_records
    FROM names LEFT JOIN seen ON seen.state = names.state AND months_back = 0 GROUP BY names.state
    UNION ALL
    SELECT months_ahead + 1, later, sum(expected_records * rate)
    FROM chain JOIN rates USING (state) WHERE months_ahead < 36 GROUP BY months_ahead, later
)
SELECT * FROM chain
