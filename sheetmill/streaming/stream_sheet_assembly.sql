WITH names AS (
    SELECT form_id, roster_id, sheet_no, list(display_name ORDER BY slot) AS names
    FROM placements JOIN loaded_people USING (roster_id, line_no) GROUP BY ALL
)
SELECT form_id, roster_id, sheet_no, names.names, first_line_no, last_line_no,
    n_candidates = capacity AS is_full
FROM sheets JOIN names USING (form_id, roster_id, sheet_no)
