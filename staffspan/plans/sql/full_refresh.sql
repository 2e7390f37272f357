SELECT *, (SELECT max(data_update_date) FROM hr_transactions) AS extract_date
FROM (
    SELECT
        'daily_indicators_table' AS table_name, count(*) AS row_count, count(DISTINCT person_id) AS key_count,
        count(*) FILTER (current_program_active = 'T') AS marked_count
    FROM $daily_indicators_table
    UNION ALL
    SELECT 'latest_transactions_table', count(*), count(DISTINCT pn_id), count(*) FILTER (position_staffed = 'staffed')
    FROM $latest_transactions_table
    UNION ALL
    SELECT 'tracker_status_table', count(*), count(DISTINCT pn_id), count(*) FILTER (position_created = 'created')
    FROM $tracker_status_table
    UNION ALL
    SELECT 'tracked_positions_table', count(*), count(DISTINCT pn_id), count(position_text)
    FROM $tracked_positions_table
)
