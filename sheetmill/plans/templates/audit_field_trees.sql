WITH RECURSIVE dangling AS (
    SELECT template_id, node_no FROM nodes child
    WHERE parent IS NOT NULL
        AND NOT EXISTS (FROM nodes WHERE template_id = child.template_id AND node_no = child.parent)
    UNION ALL
    SELECT child.template_id, child.node_no
    FROM dangling JOIN nodes child
        ON child.template_id = dangling.template_id AND child.parent = dangling.node_no
),
boxes_below AS (
    SELECT template_id, node_no, count(*) AS n
    FROM (SELECT template_id, unnest(lineage) AS node_no FROM boxes) GROUP BY ALL
)
SELECT template_id, node_no,
    CASE WHEN lineage IS NOT NULL THEN 'rooted' WHEN dangling.node_no IS NOT NULL THEN 'dangling'
         ELSE 'cyclic' END AS state,
    lineage[1] AS root_no,
    (len(lineage) - 1)::INT AS depth,
    if(lineage IS NULL, NULL, coalesce(n, 0)) AS n_boxes
FROM nodes
LEFT JOIN named_nodes USING (template_id, node_no)
LEFT JOIN dangling USING (template_id, node_no)
LEFT JOIN boxes_below USING (template_id, node_no)
