WITH unmatched AS (
    FROM filled_sheets ANTI JOIN document_boxes USING (form_id, roster_id, sheet_no, field_name)
    WHERE template_status = 'readable'
),
reasons AS (
    SELECT template_id, field_name, if(count(page) > 0, 'dropped_page', 'group') AS known_reason
    FROM named_nodes GROUP BY ALL
)
SELECT form_id, field_name, coalesce(known_reason, 'absent') AS reason, count(*) AS n_sheets,
    count(DISTINCT roster_id) AS n_rosters, count(*) FILTER (value != '') AS n_nonempty
FROM unmatched LEFT JOIN reasons USING (template_id, field_name) GROUP BY ALL
