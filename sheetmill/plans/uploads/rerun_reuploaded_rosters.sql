WITH last_runs AS (
    SELECT file_path, last(file_id ORDER BY uploaded_at, file_id) AS last_run
    FROM any_requests JOIN valid_uploads ON file_id = roster_id
    WHERE source = 'files' AND is_ready AND template_status = 'readable' GROUP BY ALL
)
SELECT file_path, file_name, file_id, form_id, sheet_no, n_candidates,
    count(DISTINCT file_id) OVER (PARTITION BY file_path, file_name) AS n_runs,
    file_id = last_run AS is_current
FROM upload_sheets JOIN last_runs USING (file_path)
WHERE template_status = 'readable'
QUALIFY row_number() OVER (
    PARTITION BY file_path, file_name ORDER BY uploaded_at DESC, file_id DESC, sheet_no DESC) = 1
