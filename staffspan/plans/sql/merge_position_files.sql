SELECT DISTINCT * EXCLUDE (delivered_at)
FROM (
    SELECT nullif(COLUMNS(*), ''), NULL::BIGINT AS file_id, NULL::TIMESTAMP AS delivered_at FROM position_list
    UNION ALL
    SELECT
        named['position_code'], named['location_address'], named['city'], named['class_code'],
        named['job_title'], named['reports_to'], file_id, delivered_at
    FROM $delivered_lines WHERE file_kind = 'positions'
)
WHERE position_code IS NOT NULL
QUALIFY rank() OVER (PARTITION BY position_code ORDER BY delivered_at DESC NULLS LAST, file_id DESC) = 1
