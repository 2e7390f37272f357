SELECT
    window_start, work_region, count(*) AS changes,
    count(*) FILTER (change_kind = 'delete') AS deletes,
    count(*) FILTER (changed_at::DATE - eff_date > 60) AS backdated
FROM (SELECT *, changed_at::DATE - unnest([0, 1, 2, 3, 4, 5, 6]) AS window_start FROM $typed_changes)
GROUP BY ALL
