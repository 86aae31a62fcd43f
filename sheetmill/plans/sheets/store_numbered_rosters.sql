SELECT roster_id, line_no, candidate_no, roster_total FROM candidates WHERE source = 'rows'
