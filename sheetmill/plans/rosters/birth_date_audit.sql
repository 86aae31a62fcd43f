SELECT roster_id,
    count(*) FILTER (dob_text = '') AS n_blank,
    count(*) FILTER (dob_text != '' AND birth_date IS NULL) AS n_unreadable,
    count(*) FILTER (a > 12) AS n_day_first,
    count(*) FILTER (b > 12) AS n_month_first,
    count(*) FILTER (a <= 12 AND b <= 12 AND a != b) AS n_ambiguous,
    count(birth_date) FILTER (a IS NOT DISTINCT FROM b) AS n_plain
FROM loaded_people GROUP BY ALL
