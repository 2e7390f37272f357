SELECT
    file_id, named['pn_id'] AS pn_id, named['position_ref'] AS position_ref, named['job_title'] AS job_title,
    named['branch_name'] AS branch_name, named['work_region'] AS work_region,
    named['approved_on'] AS approved_on, named['notes'] AS notes, delivered_at, line_no
FROM $delivered_lines WHERE file_kind = 'tracker'
