SELECT file_id, uploads.status,
    len(valid.records) AS n_records,
    len([record FOR record IN valid.records IF len(record) < len(valid.header)]) AS n_short,
    if(uploads.status = 'valid', coalesce(array_to_string([name FOR name IN ['AttendeeName',
        'DateOfBirth', 'Street', 'City', 'PostalCode', 'E-mail', 'AttendeePhone']
        IF NOT list_contains(valid.header, name)], ','), ''), NULL) AS missing_columns
FROM uploads LEFT JOIN valid_uploads valid USING (file_id)
