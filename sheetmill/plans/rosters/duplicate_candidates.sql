SELECT roster_id, line_no,
    min(line_no) OVER person AS first_line_no,
    count(*) OVER person AS n_lines,
    [email, phone, street] = arg_min([email, phone, street], line_no) OVER person AS same_contact
FROM loaded_people
WHERE name_key IS NOT NULL AND birth_date IS NOT NULL
WINDOW person AS (PARTITION BY roster_id, name_key, birth_date)
QUALIFY line_no > first_line_no
