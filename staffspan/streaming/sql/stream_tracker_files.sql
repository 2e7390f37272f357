SELECT * EXCLUDE (delivered_at, line_no), if(position_ref IS NULL, 'planned', 'created') AS position_created
FROM (
    SELECT nullif(COLUMNS(*), '') FROM position_tracker
    UNION ALL BY NAME
    SELECT * FROM $delivered_tracker_lines WHERE pn_id IS NOT NULL
)
QUALIFY row_number() OVER (PARTITION BY pn_id ORDER BY delivered_at DESC NULLS LAST, file_id DESC, line_no DESC) = 1
