WITH box_counts AS (
    SELECT template_id, pages, n_hidden_layers, count(node_no) AS n_boxes
    FROM readable_templates LEFT JOIN boxes USING (template_id) GROUP BY ALL
)
SELECT template_id, octet_length(content) AS n_bytes, sha256(content) AS sha256,
    if(content IS NULL, template_id, min(template_id) OVER (PARTITION BY content)) AS first_copy_id,
    CASE WHEN pages IS NULL THEN 'corrupt' WHEN n_boxes = 0 THEN 'no_fields'
        ELSE 'fillable' END AS status,
    pages AS n_pages, n_boxes, n_hidden_layers,
    (SELECT count(*) FROM forms WHERE template_id = templates.template_id) AS n_forms
FROM templates LEFT JOIN box_counts USING (template_id)
