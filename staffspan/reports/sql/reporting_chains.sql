SELECT
    position_code, parent_code,
    min(ancestor) FILTER (is_top) AS top_code, min(steps) FILTER (is_top) AS depth, NOT bool_or(is_top) AS looped
FROM $position_ancestors
GROUP BY ALL
