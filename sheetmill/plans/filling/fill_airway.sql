SELECT roster_id, sheet_no, field_name, value, file_name
FROM filled_sheets WHERE form_id = 'airway'
