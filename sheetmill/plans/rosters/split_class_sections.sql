SELECT roster_id, section_no, min(line_no) AS first_line_no, max(line_no) AS last_line_no,
    count(*) AS n_candidates, arg_min(calendar_name, line_no) AS calendar_name
FROM sections GROUP BY ALL
