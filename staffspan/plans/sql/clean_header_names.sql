SELECT *, count(*) OVER (PARTITION BY file_id, lower(clean_name)) > 1 AS collides
FROM (
    SELECT
        file_id, ordinal, field AS raw_name,
        regexp_replace(
            replace(regexp_replace(field, '^[\s\v\x85\pZ]+|[\s\v\x85\pZ]+\z', '', 'g'), ' ', '_'),
            '[\t\n;{}()=]', '', 'g'
        ) AS clean_name
    FROM $delivered_fields WHERE line_no = 1
)
