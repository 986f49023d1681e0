"""Write a corpus as token ID shards, and read back all or selected documents.

Output directory layout:

    shards/       token IDs in the `martloom.llm.shards` format; file names sort in document order
    documents/    Parquet: the shard and token count of each document
    manifest/     Parquet: the document count, token count and global token offset of each shard

Each task attempt writes uniquely named shards, and Spark commits the `documents` rows of only one attempt, so orphaned
files from a lost executor are never listed or read. The manifest is written last and marks the output as complete.
Tasks access shards through PyArrow file systems: a shared mount, HDFS, S3, GCS or Azure.
"""

import uuid
from collections.abc import Callable, Iterator
from functools import partial
from itertools import chain, pairwise

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_set, count, xxhash64

from martloom.llm.corpus import shuffle_partitions
from martloom.llm.pretokens import CachingEncoder
from martloom.llm.shards import READ_BYTES, ShardReader, ShardWriter
from martloom.llm.texts import chunk_by_bytes
from martloom.llm.workers import broadcast_worker_singleton
from martloom.storage.location import Location, open_file_system
from martloom.storage.scratch import save

SHARD_BYTES = 1 << 28
SHARD_DOCUMENTS = 1 << 18
BATCH_IDS = 1 << 20

DOCUMENT_SCHEMA = "doc_id bigint, shard string, n_tokens bigint"

Batches = Iterator[pa.RecordBatch]


def write_token_files(
    docs_df: DataFrame,
    output_dir: str,
    tokenizer: str,
    end_id: int,
    shard_bytes: int = SHARD_BYTES,
) -> DataFrame:
    """Tokenize each full `text`, append `end_id` and write shards in ascending `doc_id` order. Return the manifest.

    `tokenizer` comes from `read_tokenizer`. Null or empty text produces only `end_id`. Rows with the same `doc_id`,
    such as repeated epochs in a data mix, are all written consecutively; rows with a null `doc_id` are dropped.
    Completed output is never overwritten, but an interrupted write can be retried.
    """
    root = Location(docs_df.sparkSession, output_dir)
    if (root / "manifest").names():
        raise FileExistsError(f"{output_dir} already holds token files.")
    encoder = broadcast_worker_singleton(
        docs_df.sparkSession, partial(CachingEncoder, tokenizer)
    )
    sort_keys = ["doc_id", xxhash64("text")]
    texts_df = docs_df.filter("doc_id IS NOT NULL").select(
        col("doc_id").cast("bigint"), "text"
    )
    write_partition = partial(
        _write_shards, encoder, (root / "shards").uri, end_id, shard_bytes
    )
    doc_index_df = (
        texts_df.repartitionByRange(*sort_keys)
        .sortWithinPartitions(*sort_keys)
        .mapInArrow(write_partition, DOCUMENT_SCHEMA)
    )

    shards = save(doc_index_df, (root / "documents").path).groupBy("shard")
    shards = shards.agg(
        count("*").alias("n_documents"), F.sum("n_tokens").alias("n_tokens")
    )
    start_offset = F.sum("n_tokens").over(Window.orderBy("shard")) - col("n_tokens")
    return save(shards.withColumn("start", start_offset), (root / "manifest").path)


def read_token_files(
    spark: SparkSession,
    input_dir: str,
    doc_ids_df: DataFrame | None = None,
    packed: bool = False,
) -> DataFrame:
    """Read documents as (`doc_id`, `start`, `n_tokens`, `ids`), optionally only those with a `doc_id` in `doc_ids_df`.

    `start` is the document's global token offset. `ids` is an array or, if `packed`, a binary of little-endian
    unsigned 32-bit integers. Only the requested frames are decompressed, and each is verified against its checksum.
    """
    root = Location(spark, input_dir)
    shards_df = spark.read.parquet((root / "manifest").path).select("shard", "start")
    if doc_ids_df is not None:
        doc_index_df = spark.read.parquet((root / "documents").path).join(
            doc_ids_df.select("doc_id"), "doc_id", "left_semi"
        )
        shards_df = shards_df.join(
            doc_index_df.groupBy("shard").agg(collect_set("doc_id").alias("wanted")),
            "shard",
        )
    schema = f"doc_id bigint, start bigint, n_tokens bigint, ids {'binary' if packed else 'array<int>'}"
    read_partition = partial(_read_shards, (root / "shards").uri, packed)
    return shards_df.repartition(shuffle_partitions(spark)).mapInArrow(
        read_partition, schema
    )


def _encode_documents(
    encoder: CachingEncoder, batches: Batches, end_id: int
) -> Iterator[tuple[int, np.ndarray]]:
    end_token = np.array([end_id], np.uint32)
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"]):
            token_ids, offsets = encoder.encode(batch["text"][chunk])
            for doc_id, (start, stop) in zip(
                batch["doc_id"][chunk].to_pylist(), pairwise(offsets.tolist())
            ):
                yield doc_id, np.concatenate([token_ids[start:stop], end_token])


def _write_shards(
    encoder: Callable[[], CachingEncoder],
    uri: str,
    end_id: int,
    shard_bytes: int,
    batches: Batches,
) -> Batches:
    fs, shard_dir = open_file_system(uri)
    fs.create_dir(shard_dir)
    id_bytes = 2 if max(encoder().vocabulary_size - 1, end_id) < 1 << 16 else 4
    documents = _encode_documents(encoder(), batches, end_id)
    for shard_index, first_document in enumerate(documents):
        shard_name = f"{TaskContext.get().partitionId():07d}-{shard_index:06d}-{uuid.uuid4().hex}.zst"
        with fs.open_output_stream(
            f"{shard_dir}/{shard_name}", compression=None, buffer_size=READ_BYTES
        ) as stream:
            writer = ShardWriter(stream, id_bytes)
            for document in chain([first_document], documents):
                writer.add(*document)
                if (
                    stream.tell() >= shard_bytes
                    or len(writer.doc_ids) >= SHARD_DOCUMENTS
                ):
                    break
            writer.finish()
        shard_names = pa.repeat(shard_name, len(writer.doc_ids))
        yield pa.record_batch(
            {"doc_id": writer.doc_ids, "shard": shard_names, "n_tokens": writer.lengths}
        )


def _read_shards(uri: str, packed: bool, batches: Batches) -> Batches:
    fs, shard_dir = open_file_system(uri)
    for manifest_row in chain.from_iterable(batch.to_pylist() for batch in batches):
        with fs.open_input_file(f"{shard_dir}/{manifest_row['shard']}") as stream:
            reader = ShardReader(stream, manifest_row["shard"])
            frames = np.flatnonzero(
                np.isin(reader.doc_ids, manifest_row.get("wanted", reader.doc_ids))
            )
            for batch_frames in np.split(
                frames, np.flatnonzero(np.diff(reader.starts[frames] // BATCH_IDS)) + 1
            ):
                token_ids = [
                    values.astype("<i4")
                    for values in reader.read(batch_frames.tolist())
                ]
                yield pa.record_batch(
                    {
                        "doc_id": reader.doc_ids[batch_frames],
                        "start": manifest_row["start"] + reader.starts[batch_frames],
                        "n_tokens": [len(values) for values in token_ids],
                        "ids": (
                            [values.tobytes() for values in token_ids]
                            if packed
                            else token_ids
                        ),
                    }
                )
