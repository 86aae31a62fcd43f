SELECT roster_id, line_no, candidate_no, name_raw
FROM loaded_people WHERE candidate_no > 9 AND candidate_no <= 15
