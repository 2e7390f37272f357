-- Each position with itself and every position above it, until its line ends or repeats.
WITH RECURSIVE lines AS MATERIALIZED (
    SELECT p.position_code, min(s.position_code) AS parent_code
    FROM position_list p LEFT JOIN position_list s
        ON s.position_code = p.reports_to AND s.position_code NOT IN ('', p.position_code)
    WHERE p.position_code <> ''
    GROUP BY 1
), climb AS (
    SELECT position_code, parent_code, position_code AS ancestor, parent_code AS above, [position_code] AS path
    FROM lines
    UNION ALL
    SELECT c.position_code, c.parent_code, l.position_code, l.parent_code, list_append(path, l.position_code)
    FROM climb c JOIN lines l ON l.position_code = c.above
    WHERE NOT list_contains(path, l.position_code)
)
SELECT position_code, parent_code, ancestor, above IS NULL AS is_top, (len(path) - 1)::INT AS steps FROM climb
