SELECT roster_id, line_no, birth_date AS printed_date,
    try(make_date(year(birth_date), a, b)) AS likely_date,
    count(*) FILTER (b > 12) OVER (PARTITION BY roster_id) AS n_month_first,
    count(*) FILTER (a > 12) OVER (PARTITION BY roster_id) AS n_day_first
FROM loaded_people
QUALIFY n_month_first >= 2 AND n_month_first > n_day_first AND a <= 12 AND b <= 12 AND a != b
