WITH measures AS (
    SELECT form_id, roster_id, sheet_no, n_pages, count(value) AS n_filled,
        coalesce(sum(length(value)), 0)::BIGINT AS n_chars, need_appearances,
        if(keep_layers, n_hidden_layers, 0) AS n_hidden_layers
    FROM printed_sheets JOIN form_states USING (form_id)
    LEFT JOIN document_boxes USING (form_id, roster_id, sheet_no)
    GROUP BY ALL
)
SELECT form_id, roster_id, sheet_no, file_name,
    if(template_status = 'readable', 'written', template_status || '_template') AS status,
    measures.n_pages, n_filled, n_chars, need_appearances, n_hidden_layers
FROM sheets LEFT JOIN measures USING (form_id, roster_id, sheet_no) WHERE is_ready
