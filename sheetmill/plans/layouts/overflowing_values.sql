SELECT form_id, roster_id, sheet_no, node_no, field_name, value, length(value)::INT AS n_chars,
    max_len,
    substr(value, max_len + 1) AS cut_text
FROM document_boxes WHERE length(value) > max_len
