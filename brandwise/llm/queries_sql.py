"""DuckDB reference implementations of the corpus queries that can be expressed in SQL."""

REPEATED_PASSAGES = r"""
WITH split AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) AS place FROM split
), windows AS (
    SELECT *, CASE WHEN count(*) OVER ahead = 50 THEN md5(string_agg(word, ' ') OVER ahead) END AS content
    FROM words
    WINDOW ahead AS (PARTITION BY doc_id ORDER BY place ROWS BETWEEN CURRENT ROW AND 49 FOLLOWING)
), repeats AS (
    SELECT *, content IS NOT NULL AND min(doc_id) OVER (PARTITION BY content) < doc_id AS repeated FROM windows
), judged AS (
    SELECT *, bool_or(repeated) OVER (PARTITION BY doc_id ORDER BY place ROWS 49 PRECEDING) AS removed FROM repeats
)
SELECT doc_id,
       count(word) AS n_words,
       count(word) FILTER (removed) AS n_removed,
       sha256(coalesce(string_agg(word, ' ' ORDER BY place) FILTER (NOT removed), '')) AS kept_sha256
FROM documents LEFT JOIN judged USING (doc_id)
GROUP BY doc_id
"""

URL_VERDICTS = """
WITH rules(verdict, host, path) AS (
    VALUES ('allow', 'com', '/'), ('block', 'example.com', '/en/'), ('allow', 'www.example.com', '/en/'),
           ('block', 'net', '/es/'), ('block', 'net', '/fr/')
), urls AS (
    SELECT page_id,
           translate(regexp_extract(coalesce(url, ''), '://([^/?#]*)', 1),
                     'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz') AS host,
           regexp_extract(coalesce(url, ''), '://[^/?#]*([^?#]*)', 1) AS path
    FROM pages
)
SELECT page_id, urls.host, urls.path, rules.host || rules.path AS rule, coalesce(verdict, 'allow') AS verdict
FROM urls LEFT JOIN rules ON ends_with('.' || urls.host, '.' || rules.host) AND starts_with(urls.path, rules.path)
QUALIFY row_number() OVER (PARTITION BY page_id ORDER BY length(rule) DESC) = 1
"""

NEAREST_EMBEDDINGS = """
WITH vectors AS (
    SELECT vec_id, [floor(1024 * x::DOUBLE)::BIGINT FOR x IN embedding] AS vector
    FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scores AS (
    SELECT queries.vec_id AS query_id, vectors.vec_id,
           coalesce(list_sum([pair[1] * pair[2] FOR pair IN list_zip(queries.vector, vectors.vector)]), 0) AS score
    FROM vectors AS queries JOIN vectors ON queries.vec_id <> vectors.vec_id
    WHERE queries.vec_id % 100 = 0
)
SELECT query_id, row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id)::INTEGER AS rank,
       vec_id, score::BIGINT AS score
FROM scores
QUALIFY rank <= 10
"""
