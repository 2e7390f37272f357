WITH t AS $typed_transactions
SELECT
    (SELECT count(*) FROM hr_transactions) AS raw_rows,
    (SELECT count(*) FROM hr_transactions) - count(*) AS repeated_rows,
    count(*) - count(eff_date) AS undated_rows,
    count(*) FILTER (eff_date > extract_date) AS future_rows,
    count(eff_date) - (SELECT count(*) FROM $standing_rows) AS superseded_rows,
    (
        SELECT count(*) FROM (
            SELECT 1 FROM t WHERE eff_date IS NOT NULL
            GROUP BY person_id, empl_record, eff_date, eff_seq HAVING count(*) > 1
        )
    ) AS clashes,
    count(DISTINCT person_id) AS persons,
    count(DISTINCT (person_id, empl_record)) AS records,
    count(*) FILTER (in_program IS NULL OR in_program NOT IN ('Y', 'N')) AS odd_flag_rows,
    (SELECT count(*) FROM $current_rows WHERE inside) AS latest_program_rows,
    max(data_update_date) AS extract_date,
    count(DISTINCT data_update_date) AS pull_dates,
    count(DISTINCT data_update_date) = 1 AS passed
FROM t
