-- The record days with their flags, indicators and five categories.
SELECT
    *,
    CASE WHEN term THEN term_label
         WHEN permanent AND substantive_old_indicator = 1 THEN 'Indeterminate'
         WHEN permanent THEN 'Acting/Assignment'
         ELSE 'Other' END AS category_row,
    CASE WHEN substantive_indicator = 1 AND inside THEN placed
         WHEN secondment_indicator = 1 AND substantive_indicator <> 2 THEN placed
         WHEN term THEN term_label
         WHEN permanent AND substantive_indicator = 2 THEN 'Indeterminate'
         WHEN permanent THEN placed
         ELSE 'Other' END AS category_substantive_old,
    CASE WHEN category_substantive_old <> 'Indeterminate' THEN category_substantive_old
         WHEN appt_type = 'Substantive' THEN 'Indeterminate'
         WHEN appt_type IS NOT NULL THEN placed
         ELSE 'Other' END AS category_current_status,
    CASE WHEN term AND inside AND sunset = 'T' THEN 'Sunset Term'
         WHEN term AND inside AND substantive_indicator = 2 THEN 'Term'
         WHEN permanent AND substantive_indicator = 2 AND appt_type IS NOT NULL THEN 'Indeterminate'
         ELSE 'Acting/assignment in program, not program Substantive' END AS category_program_substantive,
    CASE WHEN term THEN term_label
         WHEN permanent AND substantive_indicator = 1 THEN 'Indeterminate'
         ELSE 'Other' END AS category_non_substantive
FROM (
    SELECT
        d.*, f.sunset, f.substantive_old, f.substantive, f.secondment,
        max(substantive) OVER (PARTITION BY d.person_id, calendar_date) AS substantive_indicator,
        max(substantive_old) OVER (PARTITION BY d.person_id, calendar_date, in_program) AS substantive_old_indicator,
        max(secondment) OVER (PARTITION BY d.person_id, calendar_date) AS secondment_indicator,
        tenure = 'Indeterminate' AS permanent,
        if(f.sunset = 'T', 'Sunset Term', 'Term') AS term_label,
        'Acting/Assignment/Secondment' AS placed
    FROM $record_days d JOIN $transaction_flags f USING (txn_id)
)
