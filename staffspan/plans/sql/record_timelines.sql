SELECT
    person_id, empl_record, count(*) AS standing_rows,
    list(struct_pack(eff_date, position_no, empl_class, pay_status) ORDER BY eff_date) FILTER (kept) AS timeline
FROM (
    SELECT *, (position_no, empl_class, pay_status) IS DISTINCT FROM lag((position_no, empl_class, pay_status))
        OVER (PARTITION BY person_id, empl_record ORDER BY eff_date) AS kept
    FROM $standing_rows
)
GROUP BY ALL
