WITH reread AS (
    SELECT file_id AS roster_id, candidate_no AS line_no,
        list_has_any(header, ['Province', 'State/Provicne']) AS names_province,
        [if(list_contains(markers, value), '', coalesce(value, '')) FOR value IN
            [record[coalesce(list_position(header, names[1]), list_position(header, names[2]))]
             FOR names IN [['Province', 'State/Provicne'], ['E-mail', 'Email'], ['City', ' City'],
                 ['PostalCode', 'postal code']]]] AS cells
    FROM upload_records, constants
),
redated AS (
    SELECT *, coalesce(birth_date, try_strptime(
        CASE WHEN regexp_full_match(dob_text, '\d\d?/\d\d?/\d{4} ([01]\d|2[0-3]):[0-5]\d')
              AND NOT contains(dob_text, '0000') THEN dob_text[:-7]
             WHEN regexp_full_match(dob_text, '\d\d?/\d\d?/\d\d')
             THEN dob_text[:-3] || if(dob_text[-2:] < '30', '20', '19') || dob_text[-2:] END,
        '%d/%m/%Y')::DATE) AS born
    FROM people JOIN reread USING (roster_id, line_no) WHERE source = 'files'
),
mended AS (
    SELECT roster_id, line_no,
        unnest(['prov', 'email', 'city', 'postal', 'address', 'dd', 'mm', 'yyyy', 'yy', 'dob'])
            AS attr,
        coalesce(unnest([if(names_province, cells[1], 'ON'), cells[2], cells[3], cells[4],
            trim(street || ', ' || cells[3] || ' ' || cells[4], ', '), strftime(born, '%d'),
            strftime(born, '%m'), strftime(born, '%Y'), strftime(born, '%y'),
            strftime(born, '%y/%m/%d')]), '') AS new_value
    FROM redated
),
last_writes AS (
    SELECT source, form_id, roster_id, sheet_no, field_name, arg_max(value, turn) AS old_value,
        max(turn).slot AS slot, max(turn).attr AS attr
    FROM any_writes WHERE source = 'files' GROUP BY ALL
)
SELECT file_path, sheet_no, field_name, file_id, form_id, old_value, new_value
FROM last_writes
JOIN any_placements USING (source, form_id, roster_id, sheet_no, slot)
JOIN mended USING (roster_id, line_no, attr)
JOIN upload_sheets USING (source, form_id, roster_id, sheet_no)
WHERE is_newest AND old_value != new_value
