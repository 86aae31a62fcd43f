SELECT form_id, node_no, field_name, count(sheet_no) AS n_documents,
    count(*) FILTER (value != '') AS n_text,
    count(*) FILTER (value = '') AS n_blank,
    count(sheet_no) FILTER (value IS NULL) AS n_unwritten
FROM forms JOIN boxes USING (template_id)
LEFT JOIN document_boxes USING (form_id, node_no, field_name)
GROUP BY ALL
