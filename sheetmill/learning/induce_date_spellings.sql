WITH RECURSIVE unread AS (
    SELECT host_id, dob_text FROM loaded_people JOIN rosters USING (roster_id)
    WHERE birth_date IS NULL AND dob_text != ''
), shapes AS (
    SELECT order_no, clock,
        [['d', month, year], [month, 'd', year], [year, month, 'd']][order_no] AS parts,
        [CASE part WHEN 'N' THEN '([A-Za-z]+)' WHEN 'y' THEN '(\d{4})' WHEN 'yy' THEN '(\d\d)'
             ELSE number END FOR part IN parts] AS pieces,
        concat('^', pieces[1], separator, pieces[2], separator, pieces[3])
        || replace(replace(replace(clock, 'HH', '(?:[01]\d|2[0-3])'), 'mm', '[0-5]\d'),
                   'ss', '[0-5]\d') || '$' AS pattern
    FROM range(1, 4) AS orders(order_no),
        (VALUES ('M'), ('N')) AS months(month),
        (VALUES ('y'), ('yy')) AS years(year),
        (VALUES (''), (' HH:mm'), (' HH:mm:ss')) AS clocks(clock),
        (VALUES ('([^0-9A-Za-z]+)', '(\d\d?)'), ('()', '(\d\d)')) AS kinds(separator, number)
), cuts AS (
    SELECT *,
        [regexp_extract(dob_text, pattern, 2), regexp_extract(dob_text, pattern, 4)] AS marks,
        map(parts, [regexp_extract(dob_text, pattern, 1), regexp_extract(dob_text, pattern, 3),
            regexp_extract(dob_text, pattern, 5)]) AS piece
    FROM (SELECT DISTINCT dob_text FROM unread), shapes WHERE regexp_matches(dob_text, pattern)
), readers AS (
    -- The order's number stands before each spelling, so that the least one wins a tie.
    SELECT dob_text,
        list(concat(order_no, parts[1], marks[1], parts[2], marks[2], parts[3], clock)) AS spellings
    FROM cuts
    WHERE piece['y'] IS DISTINCT FROM '0000' AND try_strptime(
        concat_ws(' ', piece['y'], if(piece['yy'] < '30', '20', '19') || piece['yy'],
            piece['M'], piece['N'], piece['d']),
        ['%Y %m %d', '%Y %b %d', '%Y %B %d']) IS NOT NULL
    GROUP BY dob_text
), choices AS (
    SELECT host_id, 0 AS choice_no, '' AS spelling, 0::BIGINT AS n_read,
        list(coalesce(spellings, [])) AS rest
    FROM unread LEFT JOIN readers USING (dob_text) GROUP BY host_id
    UNION ALL
    SELECT host_id, choice_no + 1, best.option[2:], -best.lack,
        [one FOR one IN rest IF NOT list_contains(one, best.option)]
    FROM (
        SELECT *, list_min([
            {lack: -len([one FOR one IN rest IF list_contains(one, option)]), option: option}
            FOR option IN list_distinct(flatten(rest))]) AS best
        FROM choices
    )
    WHERE best IS NOT NULL
)
SELECT host_id, choice_no, spelling, n_read, len(rest) AS n_left FROM choices WHERE choice_no > 0
