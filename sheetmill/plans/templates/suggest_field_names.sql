WITH lacking AS (
    FROM fitting_forms JOIN form_fields USING (form_id)
    ANTI JOIN box_names USING (template_id, field_name)
),
choices AS (
    SELECT template_id, field_name AS choice
    FROM fitting_forms JOIN box_names USING (template_id)
    ANTI JOIN form_fields USING (form_id, field_name)
),
spelt AS (
    SELECT template_id, field_name, choice,
        [[if(c BETWEEN 'A' AND 'Z', lower(c), c) FOR c IN string_split(name, '')
            IF c NOT IN ('', ' ')]
         FOR name IN [field_name, choice]] AS letters
    FROM lacking JOIN choices USING (template_id)
),
-- levenshtein() counts bytes, so each character is first exchanged for one of a single byte.
recoded AS (
    SELECT *, [coalesce(array_to_string(
        [chr(list_position(list_sort(list_distinct(flatten(letters))), c)) FOR c IN word], ''), '')
        FOR word IN letters] AS words
    FROM spelt
),
near AS (SELECT *, levenshtein(words[1], words[2])::INT AS edits FROM recoded WHERE edits <= 2)
SELECT template_id, field_name, form_id, first(choice ORDER BY edits, choice) AS suggestion,
    min(edits) AS distance
FROM lacking LEFT JOIN near USING (template_id, field_name) GROUP BY ALL
