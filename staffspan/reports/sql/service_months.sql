-- Months from each scenario's start to the term's end, and to the cutoff or an earlier notice.
SELECT * EXCLUDE (months), months[1] AS months_difference, months[2] AS accumulated_months
FROM (
    SELECT
        person_id, allowed_gap, start_date, end_date, sunset_date,
        [
            round(
                12 * (year(d) - year(start_date)) + month(d) - month(start_date)
                + if(d = last_day(d) AND start_date = last_day(start_date), 0, (day(d) - day(start_date)) / 31),
                8
            )
            FOR d IN [end_date, least(sunset_date, DATE '2024-02-26')]
        ] AS months
    FROM $service_walk WHERE is_final
)
