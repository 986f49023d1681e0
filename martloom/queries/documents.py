"""Document import, sync, soft-delete and lookup queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from martloom.jobs import documents as document_jobs
from martloom.plans import documents as document_plans
from martloom.plans.requests import DELETE_DOCUMENT, GET_DOCUMENT
from martloom.queries.shop import EXTRACT_TIME, Shop
from martloom.sources.document_files import (
    DOCUMENT_COLUMNS,
    parse_files_by_format,
    filter_valid_documents,
)
from martloom.storage import catalog
from martloom.storage.scratch import materialize


def _select_valid_documents(parsed_docs: DataFrame) -> DataFrame:
    return filter_valid_documents(parsed_docs).select(
        "file_name", "doc_index", *DOCUMENT_COLUMNS
    )


def _validate_format(shop: Shop, file_format: str) -> DataFrame:
    parsed_docs = materialize(
        parse_files_by_format(shop["import_files"], file_format), "parsed-files"
    )
    document_jobs.quarantine_documents(parsed_docs, shop.warehouse)
    return _select_valid_documents(parsed_docs)


def import_json_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the JSON files, quarantine invalid documents and return the valid ones with defaults applied."""
    return _validate_format(Shop(spark, source_dir), "json")


def import_csv_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Parse the CSV files, quarantine invalid documents and return the valid ones with defaults applied."""
    return _validate_format(Shop(spark, source_dir), "csv")


def import_txt_paragraphs(spark: SparkSession, source_dir: str) -> DataFrame:
    """Split the text files into one document per paragraph, each with a generated ID and title."""
    return _select_valid_documents(
        parse_files_by_format(Shop(spark, source_dir)["import_files"], "txt")
    )


def document_batch_import(spark: SparkSession, source_dir: str) -> DataFrame:
    """Import all files into the document store, and report successes and failures per file."""
    shop = Shop(spark, source_dir)
    return document_jobs.import_files(shop["import_files"], shop.warehouse)


def wiki_document_sync(
    spark: SparkSession, source_dir: str, now: datetime = EXTRACT_TIME
) -> DataFrame:
    """Merge wiki pages into the document store and return the action taken for each page."""
    shop = Shop(spark, source_dir, now)
    shop.adopt(catalog.DOCUMENT_STORE)
    return document_jobs.sync_wiki(shop["wiki_documents"], shop.warehouse, now)


def document_soft_delete(spark: SparkSession, source_dir: str) -> DataFrame:
    """Soft-delete the requested documents and return the document store with newly deleted rows flagged."""
    shop = Shop(spark, source_dir)
    shop.adopt(catalog.DOCUMENT_STORE)
    newly_deleted = document_jobs.soft_delete(
        DELETE_DOCUMENT.calls(shop.requests), shop.warehouse
    )
    delete_flags = newly_deleted.select("insert_seq", lit(True).alias("newly_deleted"))
    return (
        shop.stored(catalog.DOCUMENT_STORE)
        .select(
            "insert_seq", "doc_id", "chunk_id", "version", "updated_at", "is_deleted"
        )
        .join(delete_flags, "insert_seq", "left")
        .fillna({"newly_deleted": False})
    )


def document_lookup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one non-deleted row for each requested document."""
    shop = Shop(spark, source_dir)
    return document_plans.look_up(GET_DOCUMENT.calls(shop.requests), shop["doc_chunks"])


def doc_quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute daily quality metrics per source: volume, chunk size, missing embeddings, duplicates and latency."""
    return document_plans.quality_1d(Shop(spark, source_dir)["doc_chunks"])
