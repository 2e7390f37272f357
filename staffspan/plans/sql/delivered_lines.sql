-- The lines of the files without colliding names, each as a map from lower-case name to value.
SELECT
    file_id, file_kind, delivered_at, line_no, map(list(lower(clean_name)), list(nullif(field, ''))) AS named
FROM $delivered_fields JOIN (
    SELECT * FROM $clean_header_names QUALIFY NOT bool_or(collides) OVER (PARTITION BY file_id)
) USING (file_id, ordinal)
WHERE line_no > 1
GROUP BY ALL
