WITH texts AS (
    SELECT true AS is_item, item_id AS id, text FROM (SELECT DISTINCT * FROM benchmark)
    UNION ALL SELECT false, doc_id, text FROM documents
), terms AS (
    SELECT is_item, id, if(is_item, text, NULL) AS wording, unnest(regexp_extract_all(
        translate(text, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+')) AS term
    FROM texts
), postings AS (
    SELECT id AS doc_id, term, count(*) AS tf,
        sum(count(*)) OVER (PARTITION BY id)::BIGINT AS n_terms,
        count(*) OVER (PARTITION BY term) AS df
    FROM terms WHERE NOT is_item GROUP BY id, term
), totals AS (
    SELECT count(DISTINCT doc_id) AS all_docs, sum(tf)::BIGINT AS all_terms FROM postings
), by_wording AS (
    SELECT id AS item_id, doc_id, sum(
        floor(1000 * ln((2 * all_docs + 2) / (2 * df + 1)))::BIGINT
        * (1000000000 * tf // (1000 * tf + 8 * (25 + 75 * n_terms * all_docs // all_terms)))
    )::BIGINT AS score
    FROM terms JOIN postings USING (term), totals
    WHERE is_item GROUP BY id, wording, doc_id
)
SELECT item_id,
    row_number() OVER (PARTITION BY item_id ORDER BY max(score) DESC, doc_id)::INT AS rank,
    doc_id,
    max(score) AS score
FROM by_wording WHERE score > 0 GROUP BY item_id, doc_id
QUALIFY rank <= 10
