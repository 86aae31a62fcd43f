WITH revisions AS (
    SELECT template_id,
        lag(template_id) OVER (PARTITION BY series ORDER BY published_at, template_id)
            AS previous_id
    FROM readable_templates QUALIFY previous_id IS NOT NULL
),
places AS (
    SELECT template_id AS owner_id, field_name,
        array_to_string(list_sort(list(DISTINCT page)), ',') AS page_list
    FROM boxes GROUP BY ALL
),
earlier AS (FROM revisions JOIN places ON owner_id = previous_id),
later AS (FROM revisions JOIN places ON owner_id = template_id)
SELECT template_id, field_name, previous_id,
    CASE WHEN earlier.page_list IS NULL THEN 'added' WHEN later.page_list IS NULL THEN 'removed'
         ELSE 'moved' END AS change,
    coalesce(earlier.page_list, '') AS old_pages,
    coalesce(later.page_list, '') AS new_pages
FROM earlier FULL JOIN later USING (template_id, field_name, previous_id)
WHERE old_pages != new_pages
