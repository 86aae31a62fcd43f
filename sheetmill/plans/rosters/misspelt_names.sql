WITH spellings AS (
    SELECT birth_date, upper(regexp_replace(postal, '[^A-Za-z0-9]', '', 'g')) AS postal_key,
        name_key,
        count(*) AS n
    FROM loaded_people WHERE postal_key != '' GROUP BY ALL
),
pairs AS (
    SELECT birth_date, postal_key, a.name_key AS name_a, b.name_key AS name_b, a.n AS n_a,
        b.n AS n_b,
        list_distinct(string_split(name_a || name_b, '')) AS alphabet
    FROM spellings a JOIN spellings b USING (birth_date, postal_key)
    WHERE a.name_key < b.name_key
)
-- levenshtein() counts bytes, so each character is first exchanged for one of a single byte.
SELECT birth_date, postal_key, name_a, name_b,
    levenshtein(
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(name_a, '')], ''),
        array_to_string([chr(list_position(alphabet, c)) FOR c IN string_split(name_b, '')], '')
    )::INT AS distance,
    n_a, n_b
FROM pairs WHERE distance <= 2
