SELECT request.form_id, request.roster_id, host_id, exported_at + INTERVAL 24 HOURS AS due_at,
    count(log_id) AS n_failed
FROM requests request LEFT JOIN log_entries log
    ON (log.form_id, log.roster_id) = (request.form_id, request.roster_id)
    AND logged_at BETWEEN exported_at AND exported_at + INTERVAL 24 HOURS
GROUP BY ALL HAVING count(*) FILTER (status = 'written') = 0
