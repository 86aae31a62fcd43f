SELECT form_id, roster_id, line_no, sheet_no, slot,
    trim(state_provicne, white_space) AS stated_province
FROM placements SEMI JOIN (FROM live_entries WHERE attr = 'prov') USING (form_id, slot), constants
WHERE NOT has_province AND NOT regexp_full_match(stated_province, '(?i)(on|ontario)?')
