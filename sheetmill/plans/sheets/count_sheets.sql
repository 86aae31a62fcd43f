SELECT form_id, roster_id,
    coalesce(sum(sheets.n_candidates), 0)::BIGINT AS n_candidates,
    count(sheet_no) AS n_sheets,
    coalesce(sum(capacity - sheets.n_candidates), 0)::BIGINT AS n_empty_slots
FROM requests LEFT JOIN sheets USING (form_id, roster_id) GROUP BY ALL
