SELECT host_id, form_id, date_trunc('month', make_timestamp(epoch_us(exported_at)))::DATE AS month,
    count(DISTINCT roster_id) AS n_rosters,
    sum(n_candidates)::BIGINT AS n_candidates,
    count(*) AS n_sheets,
    sum(n_pages)::BIGINT AS n_pages,
    sum(n_candidates) / sum(capacity) AS fill_rate
FROM printed_sheets GROUP BY ALL
