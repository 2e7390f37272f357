SELECT calendar_date, work_region, count(*) AS records, count(*) FILTER (pay_status = 'Active') AS active_records
FROM $record_days WHERE inside AND on_strength
GROUP BY ALL
