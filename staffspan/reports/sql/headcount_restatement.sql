WITH month_ends AS (
    SELECT calendar_date AS month_end FROM $calendar_days
    WHERE calendar_date = last_day(calendar_date)
      AND calendar_date <= (SELECT max(data_update_date) FROM hr_transactions)
), per_record AS (
    SELECT
        month_end, person_id,
        arg_max(inside AND on_strength, (eff_date, eff_seq, txn_id)) AS now,
        arg_max(inside AND on_strength, (eff_date, eff_seq, txn_id))
            FILTER (entered_on IS NULL OR entered_on <= month_end) AS known
    FROM month_ends JOIN $typed_transactions ON eff_date <= month_end
    GROUP BY month_end, person_id, empl_record
), per_person AS (
    SELECT month_end, bool_or(now) AS now, coalesce(bool_or(known), false) AS known
    FROM per_record GROUP BY month_end, person_id
)
SELECT
    month_end,
    count(*) FILTER (known) AS known_persons,
    count(*) FILTER (now) AS final_persons,
    count(*) FILTER (now AND NOT known) AS missed,
    count(*) FILTER (known AND NOT now) AS overstated
FROM month_ends LEFT JOIN per_person USING (month_end)
GROUP BY month_end
