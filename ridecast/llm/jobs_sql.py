"""Brute-force DuckDB reference queries for the corpus jobs that have a single expected result."""

BENCHMARK_CONTAMINATION = r"""
WITH doc_words AS (
    SELECT doc_id, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM (SELECT DISTINCT doc_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM documents)
), item_words AS (
    SELECT item_id, len(words) AS n_item, unnest(words) AS word, generate_subscripts(words, 1) - 1 AS place
    FROM (SELECT DISTINCT item_id, regexp_extract_all(lower(text), '[\pL\pM\pN]+') AS words FROM benchmark)
), equal AS (
    SELECT doc_id, item_id, n_item, d.place, d.place - i.place AS shift
    FROM doc_words d JOIN item_words i USING (word)
), windows AS (
    SELECT *, count(*) OVER ahead AS n_equal, max(place) OVER ahead AS last_place
    FROM equal
    WINDOW ahead AS (PARTITION BY doc_id, item_id, shift ORDER BY place RANGE BETWEEN CURRENT ROW AND 12 FOLLOWING)
)
SELECT doc_id, item_id, min(place) AS doc_start, min(place) - shift AS item_start,
       max(last_place) - min(place) + 1 AS n_words
FROM windows
WHERE n_equal >= CASE WHEN n_item < 8 THEN n_item ELSE least(10, n_item - 3 * n_item // 13) END
GROUP BY doc_id, item_id, shift
"""

_LOWER_CASED = (
    "translate({}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
)

JACCARD_GROUPS = rf"""
WITH RECURSIVE words AS (
    SELECT DISTINCT doc_id, regexp_extract_all({_LOWER_CASED.format("coalesce(text, '')")}, '[^\x20\x09-\x0D]+') AS w
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(w[start:start + 4], ' ') AS shingle
    FROM (SELECT *, unnest(generate_series(1, greatest(len(w) - 4, 1))) AS start FROM words WHERE len(w) > 0)
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM words LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), links AS (
    SELECT a, b, common = x.n AND common = y.n AS is_equal
    FROM (SELECT s.doc_id AS a, t.doc_id AS b, count(*) AS common FROM shingles s JOIN shingles t USING (shingle)
          GROUP BY ALL)
    JOIN sizes x ON x.doc_id = a JOIN sizes y ON y.doc_id = b
    WHERE 100 * common >= 80 * (x.n + y.n - common)
), reachable (doc_id, other) AS (
    SELECT doc_id, doc_id FROM sizes
    UNION
    SELECT doc_id, b FROM reachable JOIN links ON a = other
)
SELECT doc_id, n AS n_shingles, min(other) AS component_id,
       coalesce((SELECT min(b) FROM links WHERE a = doc_id AND is_equal), doc_id) AS representative_id
FROM sizes JOIN reachable USING (doc_id)
GROUP BY doc_id, n
"""

LINE_DEDUP_DIGESTS = rf"""
WITH lines AS (
    SELECT doc_id, unnest(parts) AS line, generate_subscripts(parts, 1) AS place
    FROM (SELECT DISTINCT doc_id, string_split(coalesce(text, ''), chr(10)) AS parts FROM documents)
), keyed AS (
    SELECT *, regexp_replace({_LOWER_CASED.format("line")}, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS key
    FROM lines
), judged AS (
    SELECT *, key <> '' AND count(DISTINCT doc_id) OVER (PARTITION BY key) >= 10 AS dropped FROM keyed
)
SELECT doc_id, count(*) AS n_lines, count(*) FILTER (dropped) AS n_dropped,
       sha256(coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (NOT dropped), '')) AS kept_sha256
FROM judged
GROUP BY doc_id
"""

EMBEDDING_NEIGHBOURS = """
WITH usable AS (
    SELECT DISTINCT vec_id, embedding::DOUBLE[] AS v
    FROM embeddings
    WHERE len(list_filter(embedding, lambda x: isfinite(x))) = len(embedding)
      AND len(list_filter(embedding, lambda x: x <> 0)) > 0
), distances AS (
    SELECT q.vec_id AS query_id, c.vec_id, list_distance(q.v, c.v) AS score
    FROM usable q JOIN usable c ON len(q.v) = len(c.v) AND q.vec_id <> c.vec_id
    WHERE q.vec_id % 100 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score, vec_id))::INT AS rank, vec_id, score
FROM distances
QUALIFY rank <= 10
"""

ARCHIVE_PAGES = """
WITH payloads AS (
    SELECT page_id, strlen(html) AS payload_bytes, sha256(html) AS payload_digest,
           CASE WHEN strlen(html) >= 100 THEN nullif(min(page_id) OVER (PARTITION BY html), page_id) END AS refers_to
    FROM (SELECT DISTINCT page_id, coalesce(html, '') AS html FROM pages)
)
SELECT page_id, payload_bytes, payload_digest,
       CASE WHEN refers_to IS NULL THEN 'response' ELSE 'revisit' END AS record_type, refers_to
FROM payloads
"""
