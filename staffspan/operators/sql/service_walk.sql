-- Each term employee's state after every one of their rows, one row at a time.
WITH RECURSIVE numbered AS MATERIALIZED (
    SELECT
        person_id, eff_date, term,
        coalesce(term AND pay_status = 'Active', false) AS resumes,
        reason_descr IS NOT DISTINCT FROM 'End of Specified Term' AS ends,
        row_number() OVER (PARTITION BY person_id ORDER BY eff_date, empl_record, eff_seq, txn_id) AS step
    FROM $typed_transactions WHERE eff_date IS NOT NULL
), walk AS (
    SELECT
        person_id, unnest([0, 30, 60, 90, 180]) AS allowed_gap, end_date, sunset_date, 0::BIGINT AS step,
        first_term_date AS start_date,
        NULL::STRUCT(since DATE, cause VARCHAR) AS open_break,
        NULL::STRUCT(since DATE, cause VARCHAR) AS closed_break,
        NULL::DATE AS eff_date
    FROM $term_bounds
    UNION ALL
    SELECT
        person_id, allowed_gap, end_date, sunset_date, step, new_start,
        CASE WHEN ends AND eff_date IS DISTINCT FROM end_date THEN {since: eff_date, cause: 'term_end'}
             WHEN NOT term AND eff_date > new_start AND still_open IS NULL
                 THEN {since: eff_date, cause: 'class_change'}
             ELSE still_open END,
        just_closed, eff_date
    FROM (
        SELECT
            n.*, w.allowed_gap, w.end_date, w.sunset_date,
            if(resumes AND n.eff_date - w.open_break.since > allowed_gap, n.eff_date, start_date) AS new_start,
            CASE WHEN resumes THEN open_break END AS just_closed,
            CASE WHEN NOT resumes THEN open_break END AS still_open
        FROM walk w JOIN numbered n ON n.person_id = w.person_id AND n.step = w.step + 1
    )
)
SELECT *, step = max(step) OVER (PARTITION BY person_id) AS is_final FROM walk
