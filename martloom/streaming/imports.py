"""Streaming ingestion of document files."""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from martloom.jobs.documents import store_documents
from martloom.operators.embedding import DEFAULT_EMBEDDER, Embedder
from martloom.sources.document_files import parse_files
from martloom.storage.scratch import held
from martloom.storage.warehouse import Warehouse
from martloom.streaming.runner import start_stream


def start_import(
    files: DataFrame,
    warehouse: Warehouse,
    embedder: Embedder = DEFAULT_EMBEDDER,
    every: str | None = None,
) -> StreamingQuery:
    """Parse, validate, embed and append each new file once, quarantining invalid files and documents."""

    def write_batch(batch_df: DataFrame, _: int) -> None:
        with held(parse_files(batch_df), "parsed-files") as parsed_df:
            store_documents(parsed_df, warehouse, embedder)

    return start_stream("document_import", files, write_batch, warehouse, every)
