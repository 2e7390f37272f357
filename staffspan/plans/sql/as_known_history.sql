WITH steps AS (
    SELECT change_id, changed_at, row_number() OVER (ORDER BY change_id) AS step
    FROM (SELECT DISTINCT change_id, changed_at FROM hr_updates)
), versions AS (
    SELECT
        * REPLACE (
            CASE WHEN regexp_full_match(eff_date, '\d{1,2}/\d{1,2}/\d{4}') AND eff_date NOT LIKE '%/0000'
                 THEN try_strptime(eff_date, '%m/%d/%Y')::DATE END AS eff_date
        ),
        coalesce(step, 0) AS began,
        lead(step) OVER (PARTITION BY txn_id ORDER BY step NULLS FIRST) AS ended
    FROM (SELECT * FROM hr_transactions UNION BY NAME SELECT * FROM hr_updates)
    LEFT JOIN steps USING (change_id, changed_at)
), states AS (
    SELECT *, lead(state) OVER (PARTITION BY person_id, empl_record ORDER BY state) AS next_state
    FROM (SELECT DISTINCT person_id, empl_record, unnest([began, ended]) AS state FROM versions)
    WHERE state IS NOT NULL
), standing AS (
    SELECT
        txn_id, person_id, empl_record, eff_date, in_program, appt_type, empl_class, pay_status,
        position_no, state, next_state
    FROM states JOIN versions USING (person_id, empl_record)
    WHERE began <= state AND coalesce(state < ended, true)
        AND eff_date IS NOT NULL AND change_kind IS DISTINCT FROM 'delete'
    QUALIFY row_number() OVER (
        PARTITION BY person_id, empl_record, state, eff_date ORDER BY eff_seq DESC, txn_id DESC
    ) = 1
), intervals AS (
    SELECT *, lead(eff_date) OVER (
        PARTITION BY person_id, empl_record, state ORDER BY eff_date
    ) AS next_eff_date
    FROM standing
), marked AS (
    SELECT *, if(state = lag(next_state) OVER (
        PARTITION BY txn_id, person_id, empl_record, eff_date, next_eff_date,
            in_program, appt_type, empl_class, pay_status, position_no
        ORDER BY state
    ), NULL, state) AS opened
    FROM intervals
), runs AS (
    FROM (SELECT *, max(opened) OVER (PARTITION BY txn_id ORDER BY state) AS run FROM marked)
    QUALIFY state = max(state) OVER (PARTITION BY txn_id, run)
)
SELECT
    txn_id, opening.change_id AS from_change_id, closing.change_id AS until_change_id,
    opening.changed_at AS known_from, closing.changed_at AS known_until, person_id, empl_record,
    eff_date, next_eff_date, in_program, appt_type, empl_class, pay_status, position_no
FROM runs
LEFT JOIN steps opening ON opening.step = run
LEFT JOIN steps closing ON closing.step = next_state
