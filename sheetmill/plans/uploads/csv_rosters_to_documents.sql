SELECT file_path, sheet_no, node_no, file_name, page - pages_dropped AS page_no, field_name, value
FROM upload_values JOIN boxes USING (template_id, field_name)
WHERE is_newest AND page > pages_dropped
