SELECT form_id, to_timestamp(floor(epoch(logged_at) / 3600) * 3600) AS hour_start,
    count(*) FILTER (status = 'written') AS n_written,
    count(*) FILTER (status != 'written') AS n_failed,
    count(DISTINCT roster_id) AS n_rosters
FROM log_entries GROUP BY ALL
