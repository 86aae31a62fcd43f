SELECT template_id, page AS page_no, count(node_no) AS n_boxes,
    coalesce(list(field_name ORDER BY rect[2], rect[1], node_no) FILTER (node_no IS NOT NULL), [])
        AS labels
FROM (SELECT template_id, unnest(generate_series(1, pages))::INT AS page FROM readable_templates)
LEFT JOIN boxes USING (template_id, page)
GROUP BY ALL
