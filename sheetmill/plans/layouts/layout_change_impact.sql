WITH movers AS (
    SELECT roster_id, host_id FROM requests request
    WHERE form_id = 'bronze_cross_draft' AND is_ready AND NOT EXISTS (
        FROM host_fields
        WHERE form_id = 'bronze_cross' AND host_key NOT IN (
            SELECT host_key FROM host_settings WHERE host_id = request.host_id
                AND host_value IS NOT NULL))
        AND 'bronze_cross' IN (SELECT form_id FROM forms)
),
seats AS (
    SELECT *,
        if(candidate_no <= first_capacity, 1,
            2 + (candidate_no - first_capacity - 1) // next_capacity)
            AS sheet_no,
        if(candidate_no <= first_capacity, candidate_no,
           next_first_slot + (candidate_no - first_capacity - 1) % next_capacity) AS slot
    FROM loaded_people JOIN movers USING (roster_id) JOIN forms ON form_id = 'bronze_cross'
),
new_values AS (
    SELECT roster_id, sheet_no, field_name, last(value ORDER BY stage, slot, seq, attr) AS new_value
    FROM (
        SELECT roster_id, sheet_no, field_name, host_value AS value, 0 AS stage
        FROM seats JOIN host_fields USING (form_id) JOIN host_settings USING (host_id, host_key)
        UNION ALL BY NAME
        SELECT roster_id, sheet_no, total_field AS field_name, roster_total::VARCHAR AS value,
            1 AS stage
        FROM seats WHERE total_field IS NOT NULL
        UNION ALL BY NAME
        SELECT roster_id, sheet_no, field_name, value, 2 AS stage, slot, seq, attr
        FROM seats JOIN live_entries USING (form_id, slot)
        JOIN attributes USING (source, roster_id, line_no, attr)
    )
    GROUP BY ALL
),
old_values AS (
    SELECT roster_id, sheet_no, field_name, value AS old_value
    FROM field_values SEMI JOIN movers USING (roster_id) WHERE form_id = 'bronze_cross_draft'
)
SELECT roster_id, sheet_no, field_name,
    CASE WHEN old_value IS NULL THEN 'added' WHEN new_value IS NULL THEN 'removed'
        ELSE 'changed' END
        AS change,
    old_value, new_value
FROM old_values FULL JOIN new_values USING (roster_id, sheet_no, field_name)
WHERE old_value IS DISTINCT FROM new_value
