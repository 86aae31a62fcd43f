WITH details AS (
    SELECT person, roster_id, line_no, loaded_at, white_space,
        unnest(['attendee_name', 'date_of_birth', 'street', 'city', 'postal_code', 'email',
            'attendee_phone']) AS column_name,
        unnest([name_raw, dob_raw, street, city, postal, email, phone]) AS value
    FROM loaded_people JOIN persons USING (roster_id, line_no)
    JOIN (SELECT DISTINCT roster_id, line_no, loaded_at FROM roster_rows) USING (roster_id, line_no)
),
latest AS (
    FROM details WHERE trim(value, white_space) != ''
    QUALIFY row_number() OVER (
        PARTITION BY person, column_name ORDER BY loaded_at DESC, roster_id DESC, line_no DESC) = 1
)
SELECT blank.roster_id, blank.line_no, column_name, latest.value AS suggestion,
    latest.roster_id AS source_roster_id, latest.line_no AS source_line_no
FROM details blank JOIN latest USING (person, column_name)
WHERE trim(blank.value, blank.white_space) = ''
