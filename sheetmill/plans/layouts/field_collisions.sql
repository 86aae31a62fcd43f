SELECT form_id, roster_id, sheet_no, field_name, count(*) AS n_writes,
    first(value ORDER BY turn) AS first_value, first(slot ORDER BY turn) AS first_slot,
    last(value ORDER BY turn) AS kept_value, last(slot ORDER BY turn) AS kept_slot,
    count(DISTINCT value) > 1 AS is_lossy
FROM writes GROUP BY ALL HAVING n_writes > 1
