"""What DuckDB can state of the corpus reports, with no regard for scale. The tests compare the two."""

QUALITY_COUNTS = r"""
WITH texts AS (
    SELECT doc_id, coalesce(text, '') AS text, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words
    FROM documents
), numbered AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM texts
), windows AS (
    SELECT doc_id, place, list(word) OVER five AS five_words
    FROM numbered
    WINDOW five AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 4 FOLLOWING)
), repeated AS (
    SELECT doc_id, unnest(range(place, place + 5)) AS place
    FROM (FROM windows WHERE len(five_words) = 5 QUALIFY count(*) OVER (PARTITION BY doc_id, five_words) > 1)
), lines AS (
    SELECT doc_id, count(*) - count(DISTINCT line) AS n
    FROM (SELECT doc_id, unnest(string_split(text, chr(10))) AS line FROM texts)
    WHERE regexp_matches(line, '[^\x20\x09-\x0D]')
    GROUP BY doc_id
)
SELECT doc_id,
       len(words) AS n_words,
       length(regexp_replace(text, '[\x20\x09-\x0D]', '', 'g')) AS word_chars,
       len(regexp_extract_all(text, '[#*$%&|<>]')) AS n_symbols,
       coalesce(lines.n, 0) AS n_dup_lines,
       coalesce(repeats.n, 0) AS n_repeat_words,
       n_words < 10 OR 100 * n_repeat_words > 20 * n_words AS base_failed
FROM texts
LEFT JOIN lines USING (doc_id)
LEFT JOIN (SELECT doc_id, count(DISTINCT place) AS n FROM repeated GROUP BY doc_id) repeats USING (doc_id)
"""

URL_SITE_RULES = """
WITH rules(verdict, site, prefix) AS (
    VALUES ('block', 'net', '/'), ('allow', 'example.net', '/en/'), ('block', 'example.com', '/de/'),
           ('allow', 'org', '/fr/')
), parts AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, site || prefix AS rule, verdict
FROM parts LEFT JOIN rules ON ends_with('.' || host, '.' || site) AND starts_with(path, prefix)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

ALL_PAIRS_EMBEDDING_GROUPS = """
WITH RECURSIVE links AS (
    SELECT a.vec_id, b.vec_id AS other
    FROM embeddings a JOIN embeddings b ON a.label = b.label AND a.vec_id <> b.vec_id
    WHERE list_cosine_similarity(a.embedding::DOUBLE[], b.embedding::DOUBLE[]) >= 0.98
), reached(vec_id, other) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION
    SELECT reached.vec_id, links.other FROM reached JOIN links ON links.vec_id = reached.other
)
SELECT vec_id,
       (SELECT count(*) FROM links WHERE links.vec_id = reached.vec_id) AS n_links,
       min(other) AS component_id,
       min(other) = vec_id AS kept
FROM reached
GROUP BY vec_id
"""
