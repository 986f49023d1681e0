"""Brute-force reference implementations of selected corpus queries in DuckDB SQL."""

NEAR_DUPLICATE_GROUPS = r"""
WITH RECURSIVE worded AS (
    SELECT doc_id, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '[^\x20\x09-\x0D]+'
    ) AS words
    FROM documents
), shingles AS (
    SELECT DISTINCT doc_id, array_to_string(words[i:i + 1], ' ') AS shingle
    FROM worded, unnest(range(1, greatest(len(words), 2))) AS starts(i) WHERE len(words) > 0
), sizes AS (
    SELECT doc_id, count(shingle) AS n FROM worded LEFT JOIN shingles USING (doc_id) GROUP BY doc_id
), shared AS (
    SELECT a.doc_id AS one, b.doc_id AS other, count(*) AS n
    FROM shingles a JOIN shingles b USING (shingle) GROUP BY ALL
), links AS (
    SELECT one, other FROM shared JOIN sizes a ON a.doc_id = one JOIN sizes b ON b.doc_id = other
    WHERE 100 * shared.n >= 80 * (a.n + b.n - shared.n)
), reach(doc_id, reached) AS (
    SELECT doc_id, doc_id FROM documents
    UNION
    SELECT doc_id, other FROM reach JOIN links ON one = reached
)
SELECT doc_id, n AS n_shingles, min(reached) AS component_id, min(reached) = doc_id AS kept
FROM reach JOIN sizes USING (doc_id) GROUP BY doc_id, n
"""

WITHOUT_BOILERPLATE = r"""
WITH lines AS (
    SELECT doc_id, source, number, line, regexp_replace(line, '^[\x20\x09-\x0D]+|[\x20\x09-\x0D]+$', '', 'g') AS bare
    FROM documents, unnest(string_split(text, chr(10))) WITH ORDINALITY AS parts(line, number)
), spread AS (
    SELECT bare, bare != '' AND count(DISTINCT source) >= 5 AS goes FROM lines GROUP BY bare
), cleaned AS (
    SELECT doc_id, count(*) AS n_lines, count(*) FILTER (goes) AS n_removed,
           coalesce(string_agg(line, chr(10) ORDER BY number) FILTER (NOT goes), '') AS text
    FROM lines JOIN spread USING (bare) GROUP BY doc_id
)
SELECT doc_id, coalesce(n_lines, 0) AS n_lines, coalesce(n_removed, 0) AS n_removed, cleaned.text
FROM documents LEFT JOIN cleaned USING (doc_id)
"""

HIGHEST_INNER_PRODUCTS = """
WITH vectors AS (
    SELECT vec_id, [floor(64 * x::DOUBLE) FOR x IN embedding] AS whole FROM embeddings
    WHERE len([x FOR x IN embedding IF isfinite(x)]) = len(embedding)
), scored AS (
    SELECT q.vec_id AS query_id, v.vec_id, list_inner_product(q.whole, v.whole)::BIGINT AS score
    FROM vectors q JOIN vectors v ON q.vec_id != v.vec_id WHERE q.vec_id % 20 = 0
)
SELECT query_id, (row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id))::INT AS rank, vec_id, score
FROM scored QUALIFY rank <= 20
"""

WITHOUT_DUPLICATE_SPANS = r"""
WITH worded AS (
    SELECT doc_id, regexp_extract_all(coalesce(text, ''), '[^\x20\x09-\x0D]+') AS words FROM documents
), repeats AS (
    SELECT doc_id, i FROM worded, unnest(range(1, len(words) - 18)) AS starts(i)
    QUALIFY row_number() OVER (PARTITION BY array_to_string(words[i:i + 19], ' ') ORDER BY doc_id, i) > 1
), removed AS (
    SELECT DISTINCT doc_id, unnest(range(i, i + 20)) AS number FROM repeats
), numbered AS (
    SELECT doc_id, number, word FROM worded, unnest(words) WITH ORDINALITY AS parts(word, number)
), kept AS (
    SELECT doc_id, count(*) AS n, string_agg(word, ' ' ORDER BY number) AS text
    FROM numbered ANTI JOIN removed USING (doc_id, number) GROUP BY doc_id
)
SELECT doc_id, len(words) AS n_words, len(words) - coalesce(n, 0) AS n_removed,
       sha256(coalesce(text, '')) AS kept_sha256
FROM worded LEFT JOIN kept USING (doc_id)
"""

BENCHMARK_HITS = r"""
WITH texts AS (
    SELECT doc_id AS id, false AS is_item, text FROM documents UNION ALL SELECT item_id, true, text FROM benchmark
), worded AS (
    SELECT id, is_item, regexp_extract_all(
        translate(coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
    ) AS words
    FROM texts
), wanted AS (
    SELECT id AS item_id, least(len(words), 10) AS n, array_to_string(words[i:i + 9], ' ') AS passage
    FROM worded, unnest(range(1, greatest(len(words) - 8, 2))) AS starts(i) WHERE is_item AND len(words) > 0
), seen AS (
    SELECT id, i, n, array_to_string(words[i:i + n - 1], ' ') AS passage
    FROM worded, (SELECT DISTINCT n FROM wanted), unnest(range(1, len(words) - n + 2)) AS starts(i) WHERE NOT is_item
), hits AS (
    SELECT id, item_id::VARCHAR AS item, unnest(range(i, i + n)) AS number FROM seen JOIN wanted USING (n, passage)
)
SELECT id AS doc_id, any_value(len(words)) AS n_words, count(DISTINCT number) AS n_hit, count(DISTINCT item) AS n_items,
       sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256,
       count(number) > 0 AS contaminated
FROM worded LEFT JOIN hits USING (id) WHERE NOT is_item GROUP BY id
"""
