"""DuckDB reference SQL for the `documents` queries."""

TEXT_PARAGRAPHS = r"""
WITH blocks AS (
    SELECT file_name, string_split(regexp_replace(content, '\r\n?', chr(10), 'g'), repeat(chr(10), 2)) AS blocks
    FROM import_files WHERE lower(file_name) LIKE '%.txt'
),
stripped AS (
    SELECT file_name, generate_subscripts(blocks, 1) AS position,
           regexp_replace(unnest(blocks), '^[\pZ\t-\r\x85]+|[\pZ\t-\r\x85]+$', '', 'g') AS content
    FROM blocks
),
numbered AS (
    SELECT *, file_name[:-5] AS stem, (row_number() OVER (PARTITION BY file_name ORDER BY position) - 1)::INT AS n
    FROM stripped WHERE content <> ''
)
SELECT file_name, n AS doc_index, printf('txt_%s_%03d', stem, n) AS doc_id, stem || ' - 段落 ' || (n + 1) AS title,
       content, 'txt' AS source_type, ['导入数据'] AS tags, 'batch_import' AS author
FROM numbered
"""

WIKI_ACTIONS = """
WITH newest AS (
    FROM doc_chunks QUALIFY row_number() OVER (PARTITION BY doc_id ORDER BY version DESC, insert_seq DESC) = 1
)
SELECT 'wiki_' || id AS doc_id,
       CASE WHEN status IS DISTINCT FROM 'published' THEN if(is_deleted = 0, 'delete', 'none')
            WHEN s.doc_id IS NULL THEN 'insert'
            WHEN is_deleted = 0 AND s.content = w.content THEN 'none' ELSE 'update' END AS action,
       CASE action WHEN 'insert' THEN 1 WHEN 'update' THEN s.version + 1 ELSE s.version END AS version,
       w.title, coalesce(w.author, '') AS author,
       CASE WHEN NOT coalesce(json_valid(w.tags), false) THEN []
            WHEN json_type(w.tags) = 'ARRAY' AND list_distinct(json_type(w.tags, '$[*]')) = ['VARCHAR']
            THEN w.tags ->> '$[*]' ELSE [] END AS tags
FROM wiki_documents w LEFT JOIN newest s ON s.doc_id = 'wiki_' || id
"""

STORE_AFTER_DELETES = """
SELECT insert_seq, doc_id, chunk_id, version, updated_at, if(requested, 1, c.is_deleted) AS is_deleted,
       requested AND c.is_deleted <> 1 AS newly_deleted
FROM (
    SELECT *, EXISTS (FROM api_requests r WHERE endpoint = 'document_delete' AND r.doc_id = d.doc_id) AS requested
    FROM doc_chunks d
) c
"""

REQUESTED_DOCUMENTS = """
SELECT request_id, doc_id, chunk_id, title, content, author, tags, created_at, updated_at
FROM api_requests JOIN doc_chunks USING (doc_id)
WHERE endpoint = 'document_get' AND is_deleted = 0
QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY version DESC, chunk_id, insert_seq DESC) = 1
"""

DAILY_QUALITY = """
SELECT created_at::DATE AS metric_date, source_type, count(*) AS doc_count, avg(length(content)) AS avg_chunk_size,
       count(*) FILTER (len(embedding) = 0) AS null_embedding_count,
       count(*) - count(DISTINCT content) AS duplicate_count,
       avg(CASE WHEN NOT json_valid(metadata) THEN NULL
                WHEN json_type(metadata, '$.ingest_ms') IN ('BIGINT', 'UBIGINT', 'DOUBLE')
                THEN (metadata ->> '$.ingest_ms')::DOUBLE END) AS avg_latency_ms
FROM doc_chunks GROUP BY metric_date, source_type
"""
