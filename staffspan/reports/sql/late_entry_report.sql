SELECT
    entry_year, reason_descr, n AS transactions, late,
    lags[(n + 1) // 2] AS median_lag, lags[(9 * n + 9) // 10] AS p90_lag, lags[n] AS max_lag
FROM (
    SELECT
        year(entered_on)::INT AS entry_year, reason_descr, count(*) AS n,
        count(*) FILTER (entered_on - eff_date > 30) AS late,
        list_sort(list((entered_on - eff_date)::INT)) AS lags
    FROM $typed_transactions
    WHERE eff_date IS NOT NULL AND entered_on IS NOT NULL
    GROUP BY 1, 2
)
