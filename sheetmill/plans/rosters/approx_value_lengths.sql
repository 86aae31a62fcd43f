WITH lengths AS (
    SELECT attr, list(length(value)::INT ORDER BY length(value)) AS sorted
    FROM attributes
    WHERE source = 'rows' AND value != ''
        AND attr IN ('name', 'last', 'first', 'street', 'city', 'postal', 'address', 'email',
            'phone')
    GROUP BY ALL
)
SELECT attr, per_mille, len(sorted) AS n_values, sorted[-1] AS max_chars,
    sorted[(n_values * per_mille + 999) // 1000] AS n_chars
FROM (SELECT *, unnest([500, 900, 990, 999]) AS per_mille FROM lengths)
