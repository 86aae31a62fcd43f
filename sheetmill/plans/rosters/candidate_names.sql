SELECT roster_id, line_no, display_name, last_name, first_name FROM loaded_people
