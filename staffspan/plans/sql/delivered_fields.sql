-- Every field of every non-empty line. Commas within quotes are set aside for the split.
WITH files AS (
    SELECT *, [
        line FOR line IN string_split(replace(regexp_replace(csv_text, '^\x{FEFF}', ''), e'\r\n', e'\n'), e'\n')
        IF line <> ''
    ] AS lines
    FROM position_files
), numbered AS (
    SELECT file_id, file_kind, delivered_at, generate_subscripts(lines, 1) AS line_no, unnest(lines) AS line
    FROM files
), split AS (
    SELECT *, string_split(array_to_string(
        list_transform(string_split(line, '"'), lambda part, i: if(i % 2 = 0, replace(part, ',', chr(1)), part)), ''
    ), ',') AS fields
    FROM numbered
)
SELECT
    file_id, file_kind, delivered_at, line_no,
    generate_subscripts(fields, 1)::INT AS ordinal, replace(unnest(fields), chr(1), ',') AS field
FROM split
