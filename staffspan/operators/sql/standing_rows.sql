-- The last row of each record and day. It is in force from eff_date to the day before ends_on.
SELECT
    *,
    lead(eff_date) OVER (PARTITION BY person_id, empl_record ORDER BY eff_date) AS next_eff_date,
    coalesce(next_eff_date, DATE '10000-01-01') AS ends_on
FROM (
    SELECT * FROM $typed_transactions
    WHERE eff_date IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY person_id, empl_record, eff_date ORDER BY eff_seq DESC, txn_id DESC
    ) = 1
)
