SELECT form_id, roster_id, sum(n_candidates)::BIGINT AS n_candidates, count(*) AS n_sheets,
    last_loaded_at
FROM sheets JOIN roster_sizes USING (roster_id) GROUP BY ALL
