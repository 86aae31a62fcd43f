WITH stored_values AS (
    SELECT host_id,
        unnest(['attendee_name', 'date_of_birth', 'street', 'city', 'postal_code', 'email',
            'attendee_phone']) AS column_name,
        unnest([attendee_name, date_of_birth, street, city, postal_code, email, attendee_phone])
            AS value
    FROM (SELECT DISTINCT * FROM roster_rows) JOIN rosters USING (roster_id)
),
classed AS (
    SELECT *, trim(value, white_space) AS bare,
        CASE WHEN value IS NULL THEN 'null' WHEN list_contains(markers, value) THEN 'marker'
             WHEN bare = '' THEN 'blank' ELSE 'filled' END AS kind
    FROM stored_values, constants
)
SELECT host_id, column_name,
    count(*) FILTER (kind = 'null') AS n_null,
    count(*) FILTER (kind = 'marker') AS n_marker,
    count(*) FILTER (kind = 'blank') AS n_blank,
    count(*) FILTER (kind = 'filled') AS n_filled,
    count(*) FILTER (kind = 'filled' AND bare != value) AS n_padded,
    (max(length(value)) FILTER (kind = 'filled'))::INT AS max_chars
FROM classed GROUP BY ALL
