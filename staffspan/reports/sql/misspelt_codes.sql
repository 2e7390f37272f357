WITH written AS (
    UNPIVOT (SELECT DISTINCT txn_id, in_program, reason_descr, appt_type, empl_class, pay_status FROM hr_transactions)
    ON COLUMNS(* EXCLUDE (txn_id)) INTO NAME column_name VALUE written_as
), known AS (
    SELECT column_name, unnest(spellings) AS stands_for FROM (VALUES
        ('in_program', ['Y', 'N']),
        ('reason_descr', ['Sunset Program', 'End of Specified Term', 'Extension']),
        ('appt_type', ['Substantive', 'Secondment In', 'Acting', 'Assignment']),
        ('empl_class', ['Greater than 6 months', '=or> 3 months =or< 6 months', 'Less than 3 months', 'Indeterminate']),
        ('pay_status', ['Active', 'Leave of Absence', 'Leave With Pay'])
    ) codes(column_name, spellings)
)
SELECT column_name, written_as, stands_for, count(*) AS transactions
FROM written JOIN known USING (column_name)
WHERE written_as <> stands_for
    AND lower(regexp_replace(written_as, '^[\s\pZ]+|[\s\pZ]+\z', '', 'g')) = lower(stands_for)
GROUP BY ALL
