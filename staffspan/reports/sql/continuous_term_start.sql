SELECT person_id, start_date, end_date, sunset_date FROM $service_walk WHERE is_final AND allowed_gap = 60
