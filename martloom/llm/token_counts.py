"""Map-side token counting per document, using a two-tier pre-token cache.

The first tier is a compact table of token counts for frequent pre-tokens, built once and broadcast. Misses fall back
to the worker's caching encoder. Pre-tokens are never shuffled. The table is only an optimization: counts are exact
whichever pre-tokens it holds, so it can be built from a sample of the corpus and reused for other data.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, octet_length

from martloom.llm.pretokens import CachingEncoder, HashTable, distinct_keys, pretokenize
from martloom.llm.texts import chunk_by_bytes, lengths_to_offsets
from martloom.llm.workers import broadcast_worker_singleton

TABLE_ENTRIES = 1 << 18

# Number of tasks, and bytes of text per task, used to sample frequent pre-tokens.
SAMPLE_TASKS = 4
SAMPLE_BYTES = 1 << 22


def count_tokens(
    docs_df: DataFrame, tokenizer: str, count_cache: HashTable | None = None
) -> DataFrame:
    """Add an `n_tokens` column with the token count of each full `text`, excluding added special tokens.

    `tokenizer` comes from `read_tokenizer`. `count_cache` must come from `build_token_count_cache` with the same
    tokenizer; by default it is built from a sample of `docs_df`. Null or empty text has zero tokens.
    """
    cache = count_cache or build_token_count_cache(docs_df, tokenizer)
    get_cache_tiers = broadcast_worker_singleton(
        docs_df.sparkSession, lambda: (cache, CachingEncoder(tokenizer))
    )

    @arrow_udf("bigint")
    def token_count(strings: pa.Array) -> pa.Array:
        return pa.array(
            [
                count
                for chunk in chunk_by_bytes(strings)
                for count in _count_batch_tokens(strings[chunk], *get_cache_tiers())
            ],
            pa.int64(),
        )

    return docs_df.withColumn("n_tokens", token_count("text"))


def build_token_count_cache(docs_df: DataFrame, tokenizer: str) -> HashTable:
    """Build a hash table mapping up to `TABLE_ENTRIES` (6 MB) frequent pre-tokens to their token count plus one."""
    texts_df = docs_df.select("text").filter(octet_length("text") <= SAMPLE_BYTES)
    total_bytes = texts_df.agg(F.sum(octet_length("text"))).first()[0] or 1
    sample_df = texts_df.sample(
        min(1.0, SAMPLE_TASKS * SAMPLE_BYTES / total_bytes), seed=0
    ).repartition(SAMPLE_TASKS)
    entries = sample_df.mapInArrow(
        partial(_sample_frequent_pretokens, tokenizer), "key bigint, length bigint"
    ).toArrow()
    keys, positions, _ = distinct_keys(entries["key"].to_numpy().view(np.uint64))
    cache = HashTable(TABLE_ENTRIES)
    cache.add(keys, entries["length"].to_numpy()[positions] + 1)
    return cache


def _sample_frequent_pretokens(
    tokenizer: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the hashes and token counts of a partition's most frequent pre-tokens, skipping those seen only once."""
    pretokens = pretokenize(
        pa.chunked_array(
            [batch["text"] for batch in batches], pa.string()
        ).combine_chunks()
    )
    keys, positions, codes = distinct_keys(pretokens.hashes())
    frequencies = np.bincount(codes)
    top_indices = np.argsort(-frequencies)[
        : min(TABLE_ENTRIES // SAMPLE_TASKS, np.count_nonzero(frequencies > 1))
    ]
    _, token_counts = CachingEncoder(tokenizer, TABLE_ENTRIES).locate(
        pretokens, keys[top_indices], positions[top_indices]
    )
    yield pa.record_batch(
        {"key": keys[top_indices].view(np.int64), "length": token_counts}
    )


def _count_batch_tokens(
    strings: pa.Array, count_cache: HashTable, encoder: CachingEncoder
) -> list[int]:
    pretokens = pretokenize(strings)
    keys = pretokens.hashes()
    token_counts = count_cache.get(keys).astype(np.int64) - 1
    cache_misses = np.flatnonzero(token_counts < 0)
    token_counts[cache_misses] = encoder.locate(
        pretokens, keys[cache_misses], cache_misses
    )[1]
    return np.diff(lengths_to_offsets(token_counts)[pretokens.bounds]).tolist()
