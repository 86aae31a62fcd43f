WITH occurrences AS (
    SELECT roster_id, host_id, exported_at, header_name, count(*) AS n
    FROM (SELECT *, unnest(header_names) AS header_name FROM rosters)
    WHERE header_name IS NOT NULL GROUP BY ALL
),
read_names AS (
    SELECT unnest(['AttendeeName', 'DateOfBirth', 'Street', 'City', 'Province', 'PostalCode',
        'E-mail', 'AttendeePhone']) AS meant
)
SELECT host_id, header_name,
    CASE WHEN meant = header_name THEN 'read' WHEN meant IS NULL THEN 'unused'
        ELSE 'near_miss' END AS kind,
    meant, count(*) AS n_rosters, count(*) FILTER (n > 1) AS n_repeating,
    min(exported_at) AS first_seen, max(exported_at) AS last_seen
FROM occurrences LEFT JOIN read_names
    ON lower(regexp_replace(header_name, '[^A-Za-z]', '', 'g')) = lower(replace(meant, '-', ''))
GROUP BY ALL
