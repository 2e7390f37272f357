-- The extract as if it had been pulled again after the last change.
SELECT * REPLACE (
    greatest(
        (SELECT max(data_update_date) FROM hr_transactions), (SELECT max(data_update_date) FROM hr_updates)
    ) AS data_update_date
)
FROM $merge_updates
