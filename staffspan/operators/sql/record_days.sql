-- Each record's row in force on each day of the calendar.
SELECT * FROM $standing_rows JOIN $calendar_days ON eff_date <= calendar_date AND calendar_date < ends_on
