SELECT file_path, sheet_no, field_name, file_id, form_id, value FROM upload_values WHERE is_newest
