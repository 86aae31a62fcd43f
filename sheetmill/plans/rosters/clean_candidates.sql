SELECT roster_id, line_no, candidate_no, name_raw, dob_raw, street, city, prov, postal, email,
    phone,
    address
FROM loaded_people
