SELECT form_id, roster_id, sheet_no, file_name, template_id, need_appearances, keep_layers,
    n_candidates,
    coalesce(list({field_name: field_name, value: value} ORDER BY field_name)
        FILTER (field_name IS NOT NULL), []) AS fields
FROM sheets JOIN forms USING (form_id, template_id)
LEFT JOIN field_values USING (form_id, roster_id, sheet_no)
WHERE is_ready GROUP BY ALL
