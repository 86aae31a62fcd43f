WITH unserved AS (
    SELECT DISTINCT form_id, slot
    FROM (
        SELECT form_id, unnest(range(1, first_capacity + 1)
            || range(next_first_slot, next_first_slot + next_capacity)) AS slot
        FROM forms
    ) ANTI JOIN live_entries USING (form_id, slot)
)
SELECT form_id,
    (SELECT count(*) FROM unserved WHERE form_id = form.form_id) AS n_unserved_slots,
    (SELECT count(*) FROM form_fields WHERE form_id = form.form_id) AS n_fields,
    (SELECT count(*) FROM form_fields WHERE form_id = form.form_id AND n_sources > 1)
        AS n_shared_fields,
    template_status,
    if(template_status = 'readable', (
        SELECT count(*) FROM form_fields
        WHERE form_id = form.form_id
            AND field_name NOT IN (SELECT field_name FROM box_names
                WHERE template_id = form.template_id)
    ), NULL) AS n_unknown_fields,
    form_id NOT IN (SELECT form_id FROM unserved) AND template_status = 'readable' AS is_usable
FROM form_states form
