-- The tracker with its approval date parsed and an empty branch as null.
SELECT
    * REPLACE (nullif(branch_name, '') AS branch_name),
    CASE WHEN regexp_full_match(approved_on, '\d{1,2}/\d{1,2}/\d{4}') AND approved_on NOT LIKE '%/0000'
         THEN try_strptime(approved_on, '%m/%d/%Y')::DATE END AS approved_date
FROM position_tracker
