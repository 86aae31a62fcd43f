WITH late AS (
    SELECT DISTINCT roster_id, line_no FROM roster_rows JOIN rosters USING (roster_id)
    WHERE epoch_us(loaded_at) - epoch_us(exported_at) > 86400000000
),
punctual AS (
    SELECT source, roster_id, line_no,
        row_number() OVER (PARTITION BY roster_id ORDER BY line_no) AS k,
        count(*) OVER (PARTITION BY roster_id) AS n
    FROM loaded_people ANTI JOIN late USING (roster_id, line_no)
),
seats AS (
    SELECT *,
        if(k <= first_capacity, 1, 2 + (k - first_capacity - 1) // next_capacity) AS sheet_no,
        if(k <= first_capacity, k, next_first_slot + (k - first_capacity - 1) % next_capacity)
            AS slot
    FROM punctual JOIN requests USING (source, roster_id) WHERE is_ready
),
old_values AS (
    SELECT form_id, roster_id, sheet_no, field_name,
        last(value ORDER BY stage, slot, seq, attr) AS old_value
    FROM (
        SELECT form_id, roster_id, sheet_no, field_name, host_value AS value, 0 AS stage
        FROM seats JOIN host_fields USING (form_id) JOIN host_settings USING (host_id, host_key)
        UNION ALL BY NAME
        SELECT form_id, roster_id, sheet_no, total_field AS field_name, n::VARCHAR AS value,
            1 AS stage
        FROM seats WHERE total_field IS NOT NULL
        UNION ALL BY NAME
        SELECT form_id, roster_id, sheet_no, field_name,
            if(attr = 'number', k::VARCHAR, value) AS value,
            2 AS stage, slot, seq, attr
        FROM seats JOIN live_entries USING (form_id, slot)
        JOIN attributes USING (source, roster_id, line_no, attr)
    )
    GROUP BY ALL
),
late_counts AS (
    SELECT form_id, roster_id, sheet_no, count(*) AS n
    FROM placements SEMI JOIN late USING (roster_id, line_no) GROUP BY ALL
)
SELECT form_id, roster_id, sheet_no,
    if(EXISTS (FROM seats WHERE (form_id, roster_id, sheet_no) = (now.form_id, now.roster_id,
        now.sheet_no)),
       'updated', 'inserted') AS change,
    count(value) FILTER (old_value IS NULL) AS n_added,
    count(*) FILTER (old_value != value) AS n_changed,
    coalesce(max(n), 0) AS n_late
FROM sheets now
LEFT JOIN field_values USING (form_id, roster_id, sheet_no)
LEFT JOIN old_values USING (form_id, roster_id, sheet_no, field_name)
LEFT JOIN late_counts USING (form_id, roster_id, sheet_no)
WHERE is_ready
GROUP BY form_id, roster_id, sheet_no
HAVING n_added + n_changed > 0 OR change = 'inserted'
