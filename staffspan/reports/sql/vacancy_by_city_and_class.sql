SELECT
    classification, city,
    count(DISTINCT position_text) AS positions,
    count(DISTINCT position_text) FILTER (position_staffed = 'vacant') AS vacant,
    vacant / positions AS vacancy_rate,
    (rank() OVER (PARTITION BY classification ORDER BY vacant DESC))::INT AS city_rank
FROM (SELECT * FROM $tracked_positions_table WHERE position_text IS NOT NULL) t
JOIN $position_staffing s ON coalesce(t.pn_id, '') = s.pn_id
GROUP BY classification, city
