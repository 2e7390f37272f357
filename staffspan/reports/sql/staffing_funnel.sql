SELECT
    CASE grouping(branch_name, work_region) WHEN 0 THEN 'branch_region' WHEN 1 THEN 'branch' ELSE 'total' END AS grain,
    branch_name, work_region,
    count(*) AS tracked,
    count(*) FILTER (position_created = 'planned') AS planned,
    count(*) FILTER (position_staffed = 'staffed') AS staffed,
    count(*) FILTER (position_created = 'created' AND position_staffed = 'vacant') AS vacant,
    staffed / nullif(staffed + vacant, 0) AS fill_rate
FROM $position_staffing JOIN (
    SELECT pn_id, nullif(branch_name, '') AS branch_name, nullif(work_region, '') AS work_region
    FROM position_tracker
) USING (pn_id)
GROUP BY ROLLUP (branch_name, work_region)
HAVING count(*) > 0
