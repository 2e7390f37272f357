-- Runs of days over which a row of the daily table stays the same, the flags of the pull aside.
SELECT * EXCLUDE (run) FROM (
    SELECT * EXCLUDE (calendar_date), min(calendar_date) AS first_day, max(calendar_date) AS last_day
    FROM (
        SELECT * EXCLUDE (latest_pull, current_program_active), calendar_date - row_number() OVER (
            PARTITION BY txn_id, substantive_indicator, substantive_old_indicator, secondment_indicator
            ORDER BY calendar_date
        )::INT AS run
        FROM $daily_indicators_table
    )
    GROUP BY ALL
)
