WITH seats AS (
    SELECT form_id, roster_id, sheet_no, slot, section_no,
        nullif(trim(sections.calendar_name, white_space), '') AS title,
        min(section_no) OVER (PARTITION BY form_id, roster_id, sheet_no) AS first_section_no
    FROM placements JOIN sections USING (roster_id, line_no)
)
SELECT form_id, roster_id, sheet_no, first_section_no, count(DISTINCT section_no) AS n_sections,
    min(slot) FILTER (section_no > first_section_no) AS break_slot,
    count(DISTINCT title) AS n_titles
FROM seats GROUP BY ALL HAVING n_sections > 1
