WITH states AS (
    SELECT
        person_id, empl_record, year(calendar_date)::INT AS in_year,
        CASE WHEN NOT on_strength THEN 'Off strength' WHEN NOT inside THEN 'Outside'
             ELSE category_current_status END AS state
    FROM $labelled_days WHERE dayofyear(calendar_date) = 1
)
SELECT *, records / sum(records) OVER (PARTITION BY from_year, from_state) AS share
FROM (
    SELECT
        b.in_year - 1 AS from_year, coalesce(a.state, 'Not hired') AS from_state, b.state AS to_state,
        count(*) AS records
    FROM states b LEFT JOIN states a
        ON a.person_id = b.person_id AND a.empl_record = b.empl_record AND a.in_year = b.in_year - 1
    WHERE b.in_year > 2021
    GROUP BY ALL
)
