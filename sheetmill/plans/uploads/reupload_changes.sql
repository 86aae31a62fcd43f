WITH compared AS (
    SELECT file_id, roster_id = file_id AS is_later, candidate_no,
        [name_raw, dob_raw, street, city, prov, postal, email, phone] AS record
    FROM (SELECT file_id, unnest([file_id, previous_id]) AS roster_id FROM valid_uploads)
    JOIN candidates USING (roster_id) WHERE source = 'files'
),
by_record AS (
    SELECT file_id, record, count(*) FILTER (NOT is_later) AS earlier, count(*)
        FILTER (is_later) AS later
    FROM compared GROUP BY ALL
),
changed_places AS (SELECT file_id, candidate_no, record FROM compared
    GROUP BY ALL HAVING count(*) = 1)
SELECT file_id, previous_id,
    coalesce(sum(earlier), 0)::BIGINT AS n_before,
    coalesce(sum(later), 0)::BIGINT AS n_after,
    sum(greatest(later - earlier, 0))::BIGINT AS n_added,
    sum(greatest(earlier - later, 0))::BIGINT AS n_removed,
    (SELECT min(candidate_no) FROM changed_places WHERE file_id = upload.file_id)
        AS first_changed_no
FROM valid_uploads upload LEFT JOIN by_record USING (file_id)
WHERE previous_id IS NOT NULL
GROUP BY file_id, previous_id
