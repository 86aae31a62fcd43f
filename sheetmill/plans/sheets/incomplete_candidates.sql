SELECT form_id, roster_id, line_no, host_id, sheet_no, slot,
    string_agg(DISTINCT attr, ',' ORDER BY attr) AS lacking, count(DISTINCT attr)::INT AS n_lacking
FROM placements
JOIN live_entries USING (form_id, slot)
JOIN attributes USING (source, roster_id, line_no, attr), constants
WHERE attributes.source = 'rows' AND trim(value, white_space) = ''
GROUP BY ALL
