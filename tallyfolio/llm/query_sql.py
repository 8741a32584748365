"""Brute-force DuckDB reference SQL for some corpus queries, run against views named after the source tables."""

# Only valid when no page is blocked through an alias.
URL_VERDICTS_SQL = """
WITH rules(verdict, rule_host, rule_path) AS (
    VALUES ('allow', 'org', '/'), ('block', 'example.org', '/es/'), ('block', 'example.org', '/en/1'),
           ('allow', 'com', '/fr/'), ('block', 'com', '/de/')
), located AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, host, path, rule_host || rule_path AS rule, coalesce(verdict, 'allow') AS verdict,
       NULL::VARCHAR AS blocked_alias
FROM located LEFT JOIN rules ON ends_with('.' || host, '.' || rule_host) AND starts_with(path, rule_path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

DEDUPLICATED_LINES_SQL = r"""
WITH lines AS (
    SELECT *, row_number() OVER (ORDER BY doc_id, line_no) AS place,
           list_sort(list_distinct(regexp_extract_all(lower(line), '[^ \t\r]+'))) AS words
    FROM (
        SELECT doc_id, unnest(string_split(text, chr(10))) AS line,
               generate_subscripts(string_split(text, chr(10)), 1) AS line_no
        FROM documents
    )
), firsts AS (
    SELECT words, min(place) AS place FROM lines WHERE len(words) > 0 GROUP BY words
), postings AS (
    SELECT place, len(words) AS size, unnest(words) AS word FROM firsts
), near AS (
    SELECT later.place
    FROM postings later JOIN postings earlier ON later.word = earlier.word AND earlier.place < later.place
    WHERE 5 * least(later.size, earlier.size) >= 4 * greatest(later.size, earlier.size)
    GROUP BY later.place, earlier.place, later.size, earlier.size
    HAVING 5 * count(*) >= 4 * (later.size + earlier.size - count(*))
), judged AS (
    SELECT *, len(words) > 0 AND (place NOT IN (SELECT place FROM firsts) OR place IN (FROM near)) AS removed FROM lines
)
SELECT doc_id,
       if(text IS NULL, NULL, coalesce(string_agg(line, chr(10) ORDER BY line_no) FILTER (NOT removed), '')) AS text,
       (count(*) FILTER (removed))::INT AS n_removed
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id, documents.text
"""

EMBEDDING_COMPONENTS_SQL = """
WITH RECURSIVE usable AS (
    SELECT vec_id, embedding::DOUBLE[] AS vector FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding) AND len([x FOR x IN embedding IF x <> 0]) > 0
), links AS (
    SELECT one.vec_id, other.vec_id AS partner
    FROM usable one JOIN usable other ON one.vec_id <> other.vec_id
    WHERE if(len(one.vector) = len(other.vector), list_cosine_similarity(one.vector, other.vector), 0) >= 0.95
), reachable(vec_id, reached) AS (
    SELECT vec_id, vec_id FROM embeddings
    UNION SELECT reachable.vec_id, partner FROM reachable JOIN links ON links.vec_id = reached
)
SELECT vec_id, (SELECT count(*) FROM links WHERE links.vec_id = reachable.vec_id) AS n_links,
       min(reached) AS component_id, vec_id = min(reached) AS kept
FROM reachable GROUP BY vec_id
"""
