SELECT form_id, roster_id, line_no, candidate_no, sheet_no, sheet_kind, slot, roster_total
FROM placements
