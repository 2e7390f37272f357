-- One pull's figures per branch, from the definitions of the four published tables.
WITH tracker AS (FROM $tracker_status_table),
latest AS (
    SELECT pn_id, count(*) AS n, bool_or(position_staffed = 'staffed') AS staffed
    FROM $latest_transactions_table GROUP BY pn_id
),
listed AS (SELECT pn_id, count(*) AS n FROM $tracked_positions_table GROUP BY pn_id),
worked AS (
    SELECT branch_name, count(*) AS n, count(*) FILTER (current_program_active = 'T') AS today
    FROM (SELECT DISTINCT branch_name, position_ref FROM tracker)
    JOIN $daily_indicators_table ON position_no::VARCHAR = position_ref
    WHERE in_program = 'Y' AND pay_status = 'Active'
    GROUP BY branch_name
)
SELECT
    tracker.branch_name,
    (SELECT max(data_update_date) FROM hr_transactions) AS extract_date,
    count(*) AS tracked,
    coalesce(sum(latest.n), 0)::BIGINT AS latest_rows,
    coalesce(sum(listed.n), 0)::BIGINT AS position_rows,
    count(*) FILTER (latest.staffed) AS staffed,
    coalesce(max(worked.n), 0) AS active_days,
    coalesce(max(worked.today), 0) AS active_now
FROM tracker
LEFT JOIN latest ON latest.pn_id IS NOT DISTINCT FROM tracker.pn_id
LEFT JOIN listed ON listed.pn_id IS NOT DISTINCT FROM tracker.pn_id
LEFT JOIN worked ON worked.branch_name IS NOT DISTINCT FROM tracker.branch_name
GROUP BY tracker.branch_name
