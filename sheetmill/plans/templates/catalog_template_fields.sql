SELECT template_id, node_no, field_name, if(page IS NULL, 'group', type) AS kind, page AS page_no,
    if(page IS NULL, NULL, max_len) AS max_len
FROM named_nodes
