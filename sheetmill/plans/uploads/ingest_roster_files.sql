SELECT roster_id AS file_id, candidate_no, name_raw, dob_raw, street, city, prov, postal, email,
    phone
FROM candidates WHERE source = 'files'
