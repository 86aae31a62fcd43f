-- The terms that the statements beside the jobs are written in.
WITH RECURSIVE

constants AS (
    SELECT
        ['#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', '1.#QNAN',
         '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'] AS markers,
        array_to_string([chr(code::INT) FOR code IN
            range(9, 14) || range(28, 33) || [133, 160, 5760] || range(8192, 8203)
            || [8232, 8233, 8239, 8287, 12288]], '') AS white_space,
        '(?:"(?:[^"]|"")*")?(?:[^",\r\n][^,\r\n]*)?' AS csv_value,
        ['name_raw', 'name', 'last', 'first', 'street', 'city', 'prov', 'postal', 'address',
         'email', 'phone', 'dd', 'mm', 'yyyy', 'yy', 'dob', 'number'] AS attribute_names
),

-- Uploads ----------------------------------------------------------------------------------------

upload_texts AS (
    SELECT *, regexp_replace(try(decode(content)), '^\x{FEFF}', '') AS text FROM roster_files
),
upload_lines AS (
    SELECT upload_texts.*,
        regexp_full_match(text, csv_value || '([,\r\n]' || csv_value || ')*') AS quotes_close,
        [[CASE WHEN value NOT LIKE '"%' THEN value
               ELSE replace(regexp_extract(value, '(?s)^"((?:[^"]|"")*)"([^"].*)?$', 1), '""', '"')
                    || regexp_extract(value, '(?s)^"((?:[^"]|"")*)"([^"].*)?$', 2) END
          FOR value IN regexp_extract_all(line || ',', '(' || csv_value || '),', 1)]
         FOR line IN regexp_extract_all(
             text || chr(10), '(' || csv_value || '(?:,' || csv_value || ')*)[\r\n]', 1)
         IF trim(line, ' ' || chr(9)) != ''] AS lines
    FROM upload_texts, constants
),
uploads AS (
    SELECT file_id, host_id, file_path, form_id, uploaded_at, lines[1] AS header,
        lines[2:] AS records,
        CASE WHEN content IS NOT NULL AND text IS NULL THEN 'bad_encoding'
             WHEN content IS NULL OR regexp_full_match(text, '[ \t\r\n]*') THEN 'empty'
             WHEN NOT quotes_close THEN 'open_quote'
             WHEN list_max([len(line) FOR line IN lines]) > len(lines[1]) THEN 'surplus_values'
             ELSE 'valid' END AS status
    FROM upload_lines
),
valid_uploads AS (
    SELECT *,
        lag(file_id) OVER versions AS previous_id,
        lead(file_id) OVER versions IS NULL AS is_newest
    FROM uploads WHERE status = 'valid'
    WINDOW versions AS (PARTITION BY file_path ORDER BY uploaded_at, file_id)
),
upload_records AS (
    SELECT file_id, header, generate_subscripts(records, 1) AS candidate_no,
        unnest(records) AS record
    FROM valid_uploads
),

-- Candidates, from the loaded rosters ('rows') and from valid uploads ('files') -------------------

stored_candidates AS NOT MATERIALIZED (
    SELECT 'rows' AS source, roster_id, line_no,
        coalesce(list_contains(header_names, 'Province'), false) AS has_province,
        [attendee_name, date_of_birth, street, city, province, postal_code, email, attendee_phone,
         calendar_name, state_provicne, service_row_number] AS stored
    FROM (SELECT DISTINCT * FROM roster_rows) LEFT JOIN rosters USING (roster_id)
    UNION ALL
    SELECT 'files', file_id, candidate_no, list_contains(header, 'Province'),
        [record[list_position(header, name)] FOR name IN ['AttendeeName', 'DateOfBirth', 'Street',
            'City', 'Province', 'PostalCode', 'E-mail', 'AttendeePhone']]
    FROM upload_records
),
candidates AS NOT MATERIALIZED (
    SELECT source, roster_id, line_no, has_province,
        row_number() OVER (PARTITION BY source, roster_id ORDER BY line_no) AS candidate_no,
        count(*) OVER (PARTITION BY source, roster_id) AS roster_total,
        cells[1] AS name_raw, cells[2] AS dob_raw, cells[3] AS street, cells[4] AS city,
        if(has_province, cells[5], 'ON') AS prov, cells[6] AS postal, cells[7] AS email,
        cells[8] AS phone, cells[9] AS calendar_name, cells[10] AS state_provicne,
        cells[11] AS service_row_number
    FROM (
        SELECT *, [if(list_contains(markers, value), '', coalesce(value, '')) FOR value IN stored]
            AS cells
        FROM stored_candidates, constants
    )
),
date_texts AS NOT MATERIALIZED (
    SELECT candidates.*, white_space, trim(dob_raw, white_space) AS dob_text
    FROM candidates, constants
),
people AS NOT MATERIALIZED (
    SELECT *,
        if(contains(name_raw, ','), trim(split_part(name_raw, ',', 1), white_space),
           string_split(trim(name_raw, white_space), ' ')[-1]) AS last_name,
        if(contains(name_raw, ','), trim(split_part(name_raw, ',', 2), white_space),
           regexp_extract(trim(name_raw, white_space), '(?s)^(.*) ', 1)) AS first_name,
        if(contains(name_raw, ','), first_name || ' ' || last_name, name_raw) AS display_name,
        trim(street || ', ' || city || ' ' || postal, ', ') AS address,
        CASE WHEN regexp_full_match(dob_text,
                '\d\d?[-/.]\d\d?[-/.]\d{4}|\d{4}[-/]\d\d?[-/]\d\d?|'
                || '\d\d? [A-Za-z]+ \d{4}|[A-Za-z]+ \d\d?, \d{4}')
              AND NOT contains(dob_text, '0000')
             THEN try_strptime(dob_text,
                 ['%d/%m/%Y', '%m/%d/%Y', '%d-%m-%Y', '%m-%d-%Y', '%d.%m.%Y',
                 '%Y-%m-%d', '%Y/%m/%d', '%d %b %Y', '%d %B %Y', '%b %d, %Y', '%B %d, %Y'])::DATE
        END AS birth_date,
        if(birth_date IS NULL, NULL, try_cast(regexp_extract(dob_text, '^(\d\d?)[-/]', 1) AS INT))
            AS a,
        if(a IS NULL, NULL, try_cast(regexp_extract(dob_text, '[-/](\d+)', 1) AS INT)) AS b,
        nullif(lower(regexp_replace(
            trim(display_name, white_space), '[' || white_space || ']+', ' ', 'g')),
            '') AS name_key,
        if(contains(email, '@'), lower(trim(email, white_space)), NULL) AS email_key,
        if(regexp_matches(phone, '(?s)(\d.*){7}'), regexp_replace(phone, '\D', '', 'g'), NULL)
            AS phone_key
    FROM date_texts
),
attributes AS NOT MATERIALIZED (
    SELECT source, roster_id, line_no, unnest(attribute_names) AS attr,
        coalesce(unnest([name_raw, display_name, last_name, first_name, street, city, prov, postal,
            address, email, phone, strftime(birth_date, '%d'), strftime(birth_date, '%m'),
            strftime(birth_date, '%Y'), strftime(birth_date, '%y'),
            strftime(birth_date, '%y/%m/%d'), candidate_no::VARCHAR]), '') AS value
    FROM people, constants
),
loaded_people AS (FROM people WHERE source = 'rows'),
counters AS (
    SELECT *, try_cast(regexp_extract(trim(service_row_number, white_space), '^\d{1,9}$') AS INT)
        AS counter
    FROM loaded_people
),
sections AS (
    SELECT *, 1 + count(*) FILTER (restarts)
        OVER (PARTITION BY roster_id ORDER BY line_no) AS section_no
    FROM (
        SELECT *, counter <= lag(counter IGNORE NULLS)
            OVER (PARTITION BY roster_id ORDER BY line_no) AS restarts
        FROM counters
    )
),
trios AS (
    SELECT [roster_id, line_no] AS candidate, unnest([
        ['a', name_key, birth_date::VARCHAR, email_key],
        ['b', name_key, birth_date::VARCHAR, phone_key],
        ['c', name_key, email_key, phone_key], ['d', birth_date::VARCHAR, email_key, phone_key]])
            AS trio
    FROM loaded_people
),
links AS (
    SELECT DISTINCT a.candidate, b.candidate AS partner
    FROM trios a JOIN trios b USING (trio) WHERE list_count(trio) = 4
),
reach AS (
    SELECT roster_id, line_no, [roster_id, line_no] AS candidate FROM loaded_people
    UNION
    SELECT roster_id, line_no, partner FROM reach JOIN links USING (candidate)
),
persons AS (SELECT roster_id, line_no, min(candidate) AS person FROM reach GROUP BY ALL),
roster_sizes AS (
    SELECT roster_id, count(DISTINCT line_no) AS roster_total, max(loaded_at) AS last_loaded_at
    FROM roster_rows GROUP BY ALL
),

-- Templates --------------------------------------------------------------------------------------

readable_templates AS (
    SELECT template_id, series, published_at, (form ->> 'pages')::INT AS pages,
        coalesce(json_array_length(form, 'hidden_layers'), 0)::INT AS n_hidden_layers,
        from_json(form -> 'nodes', '[{"name": "VARCHAR", "parent": "BIGINT", "page": "INT",
            "type": "VARCHAR", "rect": ["BIGINT"], "max_len": "INT"}]') AS node_list
    FROM (SELECT *, try(decode(content)::JSON) AS form FROM templates)
    WHERE json_type(form, '$.pages') = 'UBIGINT' AND (form ->> 'pages') != '0'
        -- DuckDB's parser lets a comma stand before a closing bracket; JSON does not.
        AND NOT regexp_matches(regexp_replace(form, '"([^"\\]|\\.)*"', '0', 'g'), ',\s*[\]}]')
),
nodes AS (
    SELECT template_id, (generate_subscripts(node_list, 1) - 1)::INT AS node_no,
        unnest(node_list, max_depth := 2)
    FROM readable_templates
),
named_nodes AS (
    SELECT *, name AS field_name, [node_no] AS lineage FROM nodes WHERE parent IS NULL
    UNION ALL
    SELECT child.*, above.field_name || '.' || child.name, above.lineage || [child.node_no]
    FROM named_nodes above
    JOIN nodes child ON child.template_id = above.template_id AND child.parent = above.node_no
),
boxes AS (FROM named_nodes WHERE page IS NOT NULL),
box_names AS (SELECT DISTINCT template_id, field_name FROM boxes),

-- Forms ------------------------------------------------------------------------------------------

form_states AS (
    SELECT forms.*, pages, n_hidden_layers,
        CASE WHEN pages IS NOT NULL THEN 'readable'
             WHEN template_id IN (SELECT template_id FROM templates) THEN 'corrupt'
             ELSE 'missing' END AS template_status
    FROM forms LEFT JOIN readable_templates USING (template_id)
),
entries AS (
    SELECT form_id, slot, attr,
        unnest(coalesce(list_distinct(targets), [affixes.prefix || stem || affixes.suffix]))
            AS field_name,
        seq, targets IS NOT NULL AS is_override, list_contains(attribute_names, attr) AS is_live
    FROM (SELECT form_id, generate_subscripts(slots, 1)::INT AS slot, unnest(slots) AS affixes
        FROM forms)
    JOIN form_stems USING (form_id)
    LEFT JOIN field_overrides USING (form_id, slot, attr), constants
    WHERE slot >= first_slot
),
live_entries AS (FROM entries WHERE is_live),
form_fields AS (
    SELECT form_id, field_name, count(*) AS n_sources
    FROM (
        SELECT form_id, field_name FROM host_fields SEMI JOIN forms USING (form_id)
        UNION ALL SELECT form_id, total_field FROM forms WHERE total_field IS NOT NULL
        UNION ALL SELECT form_id, field_name FROM live_entries
    )
    GROUP BY ALL
),
name_overlaps AS (
    SELECT template_id, form_id, count(*) AS n_shared,
        (SELECT count(*) FROM box_names own WHERE own.template_id = box_names.template_id)
            AS n_names,
        (SELECT count(*) FROM form_fields own WHERE own.form_id = form_fields.form_id) AS n_fields
    FROM box_names JOIN form_fields USING (field_name)
    GROUP BY template_id, form_id
),
fitting_forms AS (
    SELECT template_id, form_id FROM name_overlaps
    QUALIFY row_number() OVER (PARTITION BY template_id ORDER BY n_shared DESC, form_id) = 1
        AND n_shared * 2 > n_fields
),

-- Requests, sheets and what is written on them ----------------------------------------------------

wishes AS NOT MATERIALIZED (
    SELECT *, coalesce((
        SELECT string_agg(DISTINCT host_key, ',' ORDER BY host_key) FROM host_fields needed
        WHERE needed.form_id = wished.form_id AND host_key NOT IN (
            SELECT host_key FROM host_settings WHERE host_id = wished.host_id
                AND host_value IS NOT NULL)
        ), '') AS missing_keys
    FROM (
        SELECT 'rows' AS source, roster_id, host_id, exported_at,
            unnest(list_distinct(form_ids)) AS form_id
        FROM rosters
        UNION ALL
        SELECT 'files', file_id, host_id, uploaded_at, form_id FROM valid_uploads
    ) wished
),
any_requests AS NOT MATERIALIZED (
    SELECT * EXCLUDE (slots), missing_keys = '' AS is_ready
    FROM wishes JOIN form_states USING (form_id)
),
any_placements AS NOT MATERIALIZED (
    SELECT *,
        if(candidate_no <= first_capacity, 1,
            2 + (candidate_no - first_capacity - 1) // next_capacity)
            AS sheet_no,
        if(candidate_no <= first_capacity, candidate_no,
           next_first_slot + (candidate_no - first_capacity - 1) % next_capacity)::INT AS slot,
        CASE WHEN NOT drop_front_page THEN 'Sheet' WHEN sheet_no = 1 THEN 'Master'
            ELSE 'Continuation' END
            AS sheet_kind,
        replace(replace(file_pattern, '{n}', sheet_no::VARCHAR), '{kind}', sheet_kind) AS file_name
    FROM candidates JOIN any_requests USING (source, roster_id)
),
any_sheets AS NOT MATERIALIZED (
    SELECT source, form_id, roster_id, sheet_no, sheet_kind, file_name, roster_total, host_id,
        exported_at, is_ready, total_field, template_id, template_status,
        if(sheet_no = 1, first_capacity, next_capacity) AS capacity,
        (sheet_kind = 'Continuation')::INT AS pages_dropped, pages - pages_dropped AS n_pages,
        count(*) AS n_candidates,
        min(candidate_no) AS first_candidate_no, max(candidate_no) AS last_candidate_no,
        min(line_no) AS first_line_no, max(line_no) AS last_line_no
    FROM any_placements GROUP BY ALL
),
any_writes AS NOT MATERIALIZED (
    SELECT source, form_id, roster_id, sheet_no, field_name, host_value AS value, NULL::INT AS slot,
        {stage: 0, slot: 0, seq: 0, attr: ''} AS turn
    FROM any_sheets JOIN host_fields USING (form_id) JOIN host_settings USING (host_id, host_key)
    WHERE is_ready
    UNION ALL
    SELECT source, form_id, roster_id, sheet_no, total_field, roster_total::VARCHAR, NULL,
        {stage: 1, slot: 0, seq: 0, attr: ''}
    FROM any_sheets WHERE is_ready AND total_field IS NOT NULL
    UNION ALL
    SELECT source, form_id, roster_id, sheet_no, field_name, value, slot,
        {stage: 2, slot: slot, seq: seq, attr: attr}
    FROM any_placements
    JOIN live_entries USING (form_id, slot)
    JOIN attributes USING (source, roster_id, line_no, attr)
    WHERE is_ready
),
any_field_values AS NOT MATERIALIZED (
    SELECT source, form_id, roster_id, sheet_no, field_name, arg_max(value, turn) AS value
    FROM any_writes GROUP BY ALL
),

requests AS (FROM any_requests WHERE source = 'rows'),
placements AS (FROM any_placements WHERE source = 'rows'),
sheets AS (FROM any_sheets WHERE source = 'rows'),
writes AS (FROM any_writes WHERE source = 'rows'),
field_values AS (SELECT * EXCLUDE (source) FROM any_field_values WHERE source = 'rows'),
filled_sheets AS (FROM field_values JOIN sheets USING (form_id, roster_id, sheet_no)),
printed_sheets AS (FROM sheets WHERE is_ready AND template_status = 'readable'),
-- Every box of every document, with a null value where the field map has none for it.
document_boxes AS (
    SELECT form_id, roster_id, sheet_no, node_no, field_name, max_len, value
    FROM printed_sheets JOIN boxes USING (template_id)
    LEFT JOIN field_values USING (form_id, roster_id, sheet_no, field_name)
    WHERE page > pages_dropped
),
upload_sheets AS (
    SELECT any_sheets.*, file_id, file_path, uploaded_at, is_newest
    FROM any_sheets JOIN valid_uploads ON file_id = roster_id
    WHERE source = 'files' AND is_ready
),
upload_values AS (
    FROM (FROM any_field_values WHERE source = 'files')
    JOIN upload_sheets USING (source, form_id, roster_id, sheet_no)
),
log_entries AS (SELECT DISTINCT * FROM render_log)
