SELECT form_id, roster_id, line_no, candidate_no, sheet_no, slot, name_raw
FROM placements ANTI JOIN live_entries USING (form_id, slot)
