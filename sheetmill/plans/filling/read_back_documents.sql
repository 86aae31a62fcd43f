SELECT form_id, roster_id, line_no, attr, sheet_no, slot, attributes.value AS expected,
    arg_min(document_boxes.value, node_no) AS found
FROM placements
JOIN live_entries USING (form_id, slot)
JOIN attributes USING (source, roster_id, line_no, attr)
LEFT JOIN document_boxes USING (form_id, roster_id, sheet_no, field_name)
WHERE attributes.source = 'rows' AND is_ready AND template_status = 'readable'
GROUP BY ALL HAVING found IS DISTINCT FROM expected
