SELECT roster_id, line_no, birth_date,
    coalesce(strftime(birth_date, '%d'), '') AS dd,
    coalesce(strftime(birth_date, '%m'), '') AS mm,
    coalesce(strftime(birth_date, '%Y'), '') AS yyyy,
    coalesce(strftime(birth_date, '%y'), '') AS yy,
    coalesce(strftime(birth_date, '%y/%m/%d'), '') AS dob
FROM loaded_people
