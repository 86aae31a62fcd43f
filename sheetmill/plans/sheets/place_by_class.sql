WITH classes AS (
    SELECT roster_id, line_no, section_no,
        row_number() OVER (PARTITION BY roster_id, section_no ORDER BY line_no) AS k,
        count(*) OVER (PARTITION BY roster_id, section_no) AS class_total
    FROM sections
)
SELECT form_id, roster_id, line_no, section_no, k AS candidate_no,
    if(k <= first_capacity, 1, 2 + (k - first_capacity - 1) // next_capacity) AS sheet_no,
    if(drop_front_page, if(sheet_no = 1, 'Master', 'Continuation'), 'Sheet') AS sheet_kind,
    if(sheet_no = 1, k, next_first_slot + (k - first_capacity - 1) % next_capacity)::INT AS slot,
    class_total
FROM classes JOIN requests USING (roster_id)
