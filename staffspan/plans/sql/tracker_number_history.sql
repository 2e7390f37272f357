WITH mentions AS (
    SELECT * FROM $delivered_tracker_lines WHERE pn_id IS NOT NULL
    QUALIFY line_no = max(line_no) OVER (PARTITION BY pn_id, file_id)
), changes AS (
    SELECT * FROM mentions
    WINDOW files AS (PARTITION BY pn_id ORDER BY delivered_at, file_id)
    QUALIFY row_number() OVER files = 1 OR position_ref IS DISTINCT FROM lag(position_ref) OVER files
)
SELECT
    pn_id, (row_number() OVER versions)::INT AS version_no, position_ref,
    if(position_ref IS NULL, 'planned', 'created') AS position_created,
    file_id, delivered_at AS valid_from, lead(delivered_at) OVER versions AS valid_to
FROM changes
WINDOW versions AS (PARTITION BY pn_id ORDER BY delivered_at, file_id)
