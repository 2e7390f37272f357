WITH s AS (SELECT *, inside AND on_strength AS serves FROM $standing_rows WHERE eff_date <= extract_date),
starts AS (
    SELECT * FROM s
    QUALIFY serves AND NOT lag(serves, 1, false) OVER (PARTITION BY person_id, empl_record ORDER BY eff_date)
), stays AS (
    SELECT
        a.tenure, min(x.eff_date) IS NOT NULL AS exited,
        (coalesce(min(x.eff_date), a.extract_date) - a.eff_date)::INT AS stay_days
    FROM starts a LEFT JOIN s x
        ON x.person_id = a.person_id AND x.empl_record = a.empl_record AND x.eff_date > a.eff_date AND NOT x.serves
    WHERE a.eff_date >= DATE '2021-01-01'
    GROUP BY a.txn_id, a.tenure, a.eff_date, a.extract_date
)
SELECT *, product(1 - exits / at_risk) OVER (PARTITION BY tenure ORDER BY stay_days) AS survival
FROM (
    SELECT
        tenure, stay_days,
        (SELECT count(*) FROM stays o WHERE o.tenure = e.tenure AND o.stay_days >= e.stay_days) AS at_risk,
        count(*) AS exits
    FROM stays e WHERE exited GROUP BY tenure, stay_days
)
