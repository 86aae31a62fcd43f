SELECT form_id, roster_id, sheet_no, page_no, sheet_kind, page_no + pages_dropped AS template_page,
    row_number() OVER (PARTITION BY form_id, roster_id ORDER BY sheet_no, page_no) AS packet_page
FROM (SELECT *, unnest(generate_series(1, n_pages))::INT AS page_no FROM sheets)
