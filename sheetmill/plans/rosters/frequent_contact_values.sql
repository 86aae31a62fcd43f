SELECT kind, value, (sum(count(*)) OVER (PARTITION BY kind))::BIGINT AS n_known,
    count(*) AS n_estimated
FROM (
    SELECT unnest(['email', 'phone', 'birth_date']) AS kind,
        unnest([email_key, phone_key, birth_date::VARCHAR]) AS value
    FROM loaded_people
)
WHERE value IS NOT NULL
GROUP BY kind, value
QUALIFY n_estimated >= 5 AND n_estimated >= 0.001 * n_known
