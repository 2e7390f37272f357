SELECT
    ancestor AS position_code,
    count(*) FILTER (steps = 1) AS direct_reports,
    count(*) AS team_positions,
    count(holders) AS team_staffed,
    coalesce(sum(holders), 0)::BIGINT AS team_holders
FROM (SELECT * FROM $position_ancestors QUALIFY bool_or(is_top) OVER (PARTITION BY position_code)) member
LEFT JOIN (
    SELECT position_no, count(*) AS holders FROM $current_rows WHERE inside AND on_strength GROUP BY 1
) ON position_no::VARCHAR = substr(member.position_code, 3)
GROUP BY ancestor
