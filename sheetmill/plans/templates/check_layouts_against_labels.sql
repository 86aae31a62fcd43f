SELECT form_id, entry.slot, attr, field_name, count(*) AS n_labels,
    count(*) FILTER (label = attr AND field_labels.slot = entry.slot) AS n_agreeing,
    n_agreeing * 2 < n_labels AS is_doubted
FROM fitting_forms
JOIN boxes USING (template_id)
JOIN field_labels USING (template_id, node_no)
JOIN live_entries entry USING (form_id, field_name)
GROUP BY form_id, entry.slot, attr, field_name
