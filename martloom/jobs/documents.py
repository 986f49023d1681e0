"""Jobs that write to the document store: file import, wiki sync and soft deletion."""

import json
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from martloom.functions.clock import timestamp_literal
from martloom.operators.combining import filter_by_keys
from martloom.operators.embedding import DEFAULT_EMBEDDER, Embedder
from martloom.operators.sequences import with_ids
from martloom.plans import documents
from martloom.session import run_concurrently
from martloom.sources import document_files
from martloom.storage import catalog
from martloom.storage.location import Location
from martloom.storage.scratch import held, materialize
from martloom.storage.table import Table
from martloom.storage.warehouse import Warehouse


def quarantine_documents(candidates: DataFrame, warehouse: Warehouse) -> None:
    """Quarantine the files and documents rejected by `parse_files`, skipping those already recorded."""
    warehouse[catalog.REJECTED_DOCUMENTS].insert_missing(
        candidates.filter("reason IS NOT NULL")
    )


def _summary_file(store: Table) -> Location:
    """Return the location of the file that caches the store's highest `insert_seq` and its embedding models.

    The file is populated only while these values and the import log are up to date.
    It is kept in the store's directory so that overwriting the store invalidates it.
    """
    return store.location / "_import_summary"


def _build_import_log_entries(chunks: DataFrame) -> DataFrame:
    return chunks.groupBy(*catalog.IMPORTED_FILES.keys).agg(
        F.max("insert_seq").alias("last_seq")
    )


def _load_store_summary(store: Table, import_log: Table) -> tuple[int, list[str]]:
    """Return the store's highest `insert_seq` and its embedding models.

    The store is scanned and the import log rebuilt only after a write by another job or an interrupted run.
    """
    if summary := _summary_file(store).read_text():
        return json.loads(summary)
    if not store.exists():
        import_log.truncate()
        return 0, []
    chunks = store.current()
    import_log.overwrite(
        _build_import_log_entries(chunks.filter("file_md5 IS NOT NULL"))
    )
    return chunks.selectExpr(
        "coalesce(max(insert_seq), 0)", "collect_set(coalesce(model, ''))"
    ).first()


def store_documents(
    candidates: DataFrame, warehouse: Warehouse, embedder: Embedder = DEFAULT_EMBEDDER
) -> None:
    """Embed and append the valid rows from `parse_files`, and quarantine the rest.

    Files are identified by name and content hash. Those already in the import log are not embedded again.
    """
    store = warehouse[catalog.DOCUMENT_STORE]
    import_log = warehouse[catalog.IMPORTED_FILES]

    def append_new_documents() -> None:
        last_seq, models = _load_store_summary(store, import_log)
        embedder.warn_of_others(store.spec.name, models)
        new_documents = import_log.missing(
            document_files.filter_valid_documents(candidates)
        )
        sequenced = with_ids(
            new_documents,
            "insert_seq",
            list(catalog.CHUNK_LINEAGE_COLUMNS),
            above=last_seq,
        )
        _summary_file(store).write_text("")
        new_last_seq, *_ = run_concurrently(
            warehouse.spark,
            lambda: sequenced.agg(F.max("insert_seq")).first()[0],
            lambda: store.append(
                documents.build_chunks(
                    sequenced, embedder, col("received_at"), version=lit(1)
                )
            ),
            lambda: import_log.append(_build_import_log_entries(sequenced)),
        )
        summary = (
            (new_last_seq, sorted({*models, embedder.name}))
            if new_last_seq
            else (last_seq, models)
        )
        _summary_file(store).write_text(json.dumps(summary))

    run_concurrently(
        warehouse.spark,
        append_new_documents,
        lambda: quarantine_documents(candidates, warehouse),
    )


def import_files(
    files: DataFrame, warehouse: Warehouse, embedder: Embedder = DEFAULT_EMBEDDER
) -> DataFrame:
    """Import JSON, text and CSV files, and write the `document_import` report with one row per file.

    An invalid file or document does not fail the rest of the import.
    """
    with held(document_files.parse_files(files), "parsed-files") as candidates:
        store_documents(candidates, warehouse, embedder)
        return warehouse.report(
            "document_import", document_files.build_file_report(candidates)
        )


def _mark_deleted(chunks: DataFrame, doc_ids: DataFrame) -> DataFrame:
    return filter_by_keys(chunks, doc_ids, "doc_id").withColumn("is_deleted", lit(1))


def sync_wiki(
    pages: DataFrame,
    warehouse: Warehouse,
    now: datetime,
    embedder: Embedder = DEFAULT_EMBEDDER,
) -> DataFrame:
    """Upsert new and edited pages as one chunk each, and soft-delete unpublished ones. Returns the sync actions."""
    store = warehouse[catalog.DOCUMENT_STORE]
    existing_chunks = store.current()
    plan = materialize(documents.plan_wiki_sync(pages, existing_chunks), "wiki-actions")

    upserts = plan.filter("action IN ('insert', 'update')").withColumn(
        "source_type", lit("wiki")
    )
    sequenced = with_ids(
        upserts, "insert_seq", ["doc_id"], above=store.greatest("insert_seq")
    )
    new_chunks = documents.build_chunks(
        sequenced, embedder, timestamp_literal(now), col("version")
    )
    deleted_chunks = _mark_deleted(existing_chunks, plan.filter("action = 'delete'"))
    _summary_file(store).write_text("")
    store.merge(
        deleted_chunks.unionByName(new_chunks, allowMissingColumns=True),
        replacing=plan.filter("action <> 'none'").select("doc_id"),
    )
    return plan.drop("content")


def soft_delete(requests: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Mark all chunks and versions of the requested documents as deleted. Returns the updated rows."""
    store = warehouse[catalog.DOCUMENT_STORE]
    deleted_chunks = materialize(
        _mark_deleted(store.current().filter("is_deleted <> 1"), requests),
        "deleted-chunks",
    )
    store.merge(
        deleted_chunks, replacing=deleted_chunks.select("insert_seq", "created_at")
    )
    return deleted_chunks
