SELECT * EXCLUDE (delivered_at, line_no) FROM $delivered_tracker_lines
