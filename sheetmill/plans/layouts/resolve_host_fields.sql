SELECT host_id, form_id, field_name, host_key, host_value AS value,
    host_value IS NULL AS is_missing,
    count(*) AS n_rosters
FROM requests JOIN host_fields USING (form_id) LEFT JOIN host_settings USING (host_id, host_key)
GROUP BY ALL
