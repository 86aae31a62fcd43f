SELECT form_id, roster_id, sheet_no,
    if(EXISTS (FROM requests WHERE form_id = log.form_id AND roster_id = log.roster_id),
       'roster_shorter', 'no_request') AS reason,
    (SELECT count(*) FROM sheets WHERE form_id = log.form_id AND roster_id = log.roster_id)
        AS n_sheets_now,
    max(logged_at) AS last_written_at
FROM log_entries log ANTI JOIN sheets USING (form_id, roster_id, sheet_no)
WHERE status = 'written'
GROUP BY form_id, roster_id, sheet_no
