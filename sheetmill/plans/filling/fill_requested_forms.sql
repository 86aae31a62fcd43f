SELECT form_id, roster_id, sheet_no, field_name, value FROM field_values
