-- Each transaction once, with its date parsed and the usual conditions named.
SELECT
    * REPLACE (
        CASE WHEN regexp_full_match(eff_date, '\d{1,2}/\d{1,2}/\d{4}') AND eff_date NOT LIKE '%/0000'
             THEN try_strptime(eff_date, '%m/%d/%Y')::DATE END AS eff_date
    ),
    eff_date AS raw_date,
    in_program IS NOT DISTINCT FROM 'Y' AS inside,
    coalesce(pay_status IN ('Active', 'Leave of Absence', 'Leave With Pay'), false) AS on_strength,
    coalesce(
        empl_class IN ('Greater than 6 months', '=or> 3 months =or< 6 months', 'Less than 3 months'),
        false
    ) AS term,
    CASE WHEN term THEN 'Term' WHEN empl_class = 'Indeterminate' THEN empl_class ELSE 'Other' END AS tenure,
    max(data_update_date) OVER () AS extract_date
FROM (SELECT DISTINCT * FROM hr_transactions)
