SELECT * EXCLUDE (allowed_gap) FROM $service_months WHERE allowed_gap = 60
