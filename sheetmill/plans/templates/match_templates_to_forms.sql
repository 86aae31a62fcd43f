SELECT template_id,
    (row_number() OVER (PARTITION BY template_id ORDER BY similarity DESC, form_id))::INT
        AS match_rank,
    form_id, n_shared, n_fields - n_shared AS n_missing, similarity
FROM (SELECT *, n_shared / (n_names + n_fields - n_shared) AS similarity FROM name_overlaps)
QUALIFY match_rank <= 3
