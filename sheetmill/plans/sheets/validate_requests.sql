WITH verdicts AS (
    SELECT roster_id, form_id,
        CASE WHEN template_status IS NULL THEN 'unknown_form'
             WHEN missing_keys != '' THEN 'host_incomplete'
             WHEN template_status != 'readable' THEN template_status || '_template'
             WHEN roster_id NOT IN (SELECT roster_id FROM roster_rows) THEN 'empty_roster'
             ELSE 'ok' END AS status,
        missing_keys
    FROM wishes LEFT JOIN form_states USING (form_id) WHERE source = 'rows'
    UNION ALL
    SELECT roster_id, '', 'no_form', '' FROM rosters WHERE coalesce(list_count(form_ids), 0) = 0
    UNION ALL
    SELECT roster_id, '', 'unlisted_roster', '' FROM roster_sizes
    ANTI JOIN rosters USING (roster_id)
)
SELECT roster_id, form_id, status, if(status = 'host_incomplete', missing_keys, '') AS missing_keys,
    coalesce(roster_total, 0) AS n_candidates
FROM verdicts LEFT JOIN roster_sizes USING (roster_id)
