SELECT roster_id, line_no, person[1] AS person_roster_id, person[2] AS person_line_no,
    count(*) OVER (PARTITION BY person) AS n_candidates,
    count(DISTINCT roster_id) OVER (PARTITION BY person) AS n_rosters
FROM persons
