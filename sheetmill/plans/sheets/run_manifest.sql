SELECT form_id, roster_id, sheet_no, sheet_kind, file_name, n_candidates, first_candidate_no,
    last_candidate_no, first_line_no, last_line_no, roster_total,
    count(*) OVER (PARTITION BY form_id, roster_id) AS n_sheets
FROM sheets WHERE is_ready
