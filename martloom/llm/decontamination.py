"""Detect and remove benchmark contamination in training documents. Built-in functions only.

The benchmark's word windows (n-grams) are broadcast as a hash table, and documents are scanned against it map-side.
Hash matches are verified against the words to rule out collisions. Only the matches are shuffled.
"""

import math
import string
from collections.abc import Iterator
from contextlib import contextmanager
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    broadcast,
    coalesce,
    col,
    collect_set,
    concat,
    explode,
    expr,
    flatten,
    get,
    greatest,
    lit,
    lower,
    monotonically_increasing_id,
    octet_length,
    pmod,
    posexplode_outer,
    regexp_count,
    regexp_extract,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    split,
    translate,
    when,
    xxhash64,
)

from martloom.llm.corpus import deduplicate_by_key, join_document_results, workspace
from martloom.llm.spans import (
    total_span_length,
    merged_spans,
    spans_or_empty,
    exclude_spans,
)
from martloom.storage.scratch import (
    BROADCAST_BYTES,
    broadcast_if_small,
    estimate_size_bytes,
    materialize,
)

WINDOW_WORDS = 10

# Words consist of ASCII letters, digits and any non-ASCII characters. Separators are listed individually because
# Java's regex engine uses a lookup table for single characters but tests ranges sequentially.
SEPARATORS = "".join(rf"\x{code:02X}" for code in range(128) if not chr(code).isalnum())


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Add `n_words`, `n_hit`, `hit_spans` (spans of word positions), `item_ids` (sorted) and `contaminated`.

    `benchmark` has `item_id` and `text`. Matching ignores ASCII case and separators. A word counts as a hit if it is
    part of a sequence matching `window` consecutive words of an item, or all of a shorter item. Items without words
    match nothing; items with a null id match but are omitted from `item_ids`. Rows with a null `doc_id` are dropped,
    and the rest are deduplicated by `doc_id`.
    """

    def build_report_columns(result: Column) -> dict[str, Column]:
        return {
            "n_words": coalesce(
                regexp_count("text", lit(f"[^{SEPARATORS}]+")), lit(0)
            ).cast("bigint"),
            "n_hit": total_span_length(result.spans),
            "hit_spans": spans_or_empty(result.spans),
            "item_ids": coalesce(result.item_ids, array()),
            "contaminated": result.isNotNull(),
        }

    docs = deduplicate_by_key(docs)
    with _scan_for_contamination(docs, benchmark, window) as (hits, item_windows):
        item_ids = sort_array(collect_set("item_id")).alias("item_ids")
        results = (
            hits.join(item_windows, "window_id")
            .groupBy("doc_id")
            .agg(_merge_hit_spans(), item_ids)
        )
        return join_document_results(
            docs, materialize(results, "contamination"), build_report_columns
        )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Drop the documents that `find_contamination` flags as contaminated, preserving all input columns."""
    docs = deduplicate_by_key(docs)
    with _scan_for_contamination(docs, benchmark, window) as (hits, _):
        contaminated_ids = materialize(hits.select("doc_id").distinct(), "contaminated")
    return docs.join(broadcast_if_small(contaminated_ids), "doc_id", "left_anti")


def cut_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = WINDOW_WORDS
) -> DataFrame:
    """Remove the words matched by `find_contamination` and their trailing separators, keeping all documents."""

    def remove_matched_words(result: Column) -> dict[str, Column]:
        leading_separators = regexp_extract("text", f"^[{SEPARATORS}]*", 0)
        words = regexp_extract_all("text", lit(f"[^{SEPARATORS}]+[{SEPARATORS}]*"), 0)
        cleaned_text = concat(
            leading_separators, array_join(exclude_spans(words, result.spans), "")
        )
        return {"text": when(result.isNull(), col("text")).otherwise(cleaned_text)}

    docs = deduplicate_by_key(docs)
    with _scan_for_contamination(docs, benchmark, window) as (hits, _):
        return join_document_results(
            docs,
            materialize(
                hits.groupBy("doc_id").agg(_merge_hit_spans()), "contamination"
            ),
            remove_matched_words,
        )


def _extract_words() -> Column:
    return regexp_extract_all("text", lit(f"[^{SEPARATORS}]+"), 0).alias("words")


def _ascii_lower(text: Column) -> Column:
    """Lowercase A-Z only. `lower` is much faster than `translate`, but would also change non-ASCII letters."""
    translated = translate(text, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(text) == F.length(text), lower(text)).otherwise(translated)


def _merge_hit_spans() -> Column:
    hit_positions = flatten(collect_set(expr("sequence(start, start + length - 1)")))
    return merged_spans(hit_positions).alias("spans")


@contextmanager
def _scan_for_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int
) -> Iterator[tuple[DataFrame, DataFrame]]:
    """Yield the hits (`doc_id`, `start`, `length`, `window_id`) and a window-to-item mapping (`window_id`, `item_id`).

    Windows are deduplicated across items before scanning. A benchmark too large for one broadcast is hash-partitioned,
    and the corpus is scanned once per partition.
    """
    if window < 1:
        raise ValueError("A window needs one word or more.")
    with workspace(docs.sparkSession) as checkpoint:
        item_windows = _benchmark_windows(benchmark, window)
        windows = (
            item_windows.select("window")
            .distinct()
            .withColumn("hash", xxhash64("window"))
        )
        windows = checkpoint(
            windows.withColumn("window_id", monotonically_increasing_id()), "windows"
        )
        n_partitions = max(1, math.ceil(estimate_size_bytes(windows) / BROADCAST_BYTES))
        scans = (
            _find_window_matches(
                docs, windows.filter(pmod("hash", lit(n_partitions)) == i)
            )
            for i in range(n_partitions)
        )
        hits = reduce(DataFrame.union, [checkpoint(scan, "hits") for scan in scans])
        yield hits, item_windows.join(windows, "window").select(
            "window_id", "item_id"
        ).distinct()


def _benchmark_windows(benchmark: DataFrame, window: int) -> DataFrame:
    """Return (`item_id`, `window`) rows, where `window` is an n-gram of lowercased words joined by single spaces."""
    items = benchmark.select("item_id", _extract_words()).filter("size(words) > 0")
    starts = sequence(lit(1), greatest(size("words") - window + 1, lit(1)))
    ngrams = items.withColumn("start", explode(starts)).select(
        "item_id", array_join(F.slice("words", "start", window), " ").alias("window")
    )
    return ngrams.withColumn("window", _ascii_lower(col("window")))


def _find_window_matches(docs: DataFrame, windows: DataFrame) -> DataFrame:
    """Find all occurrences of each window, prefiltering on the first and last word before hashing the full n-gram."""
    start = col("start")
    length = col("length")
    window_words = split("window", " ")
    keyed_windows = windows.withColumns(
        {"opening": xxhash64(window_words[0]), "length": size(window_words)}
    )
    first_word_keys = keyed_windows.select("opening", "length").distinct()
    boundary_hashes = keyed_windows.select(
        xxhash64("opening", "length", window_words[length - 1]).alias("ends")
    )

    # posexplode_outer stops Spark from tokenizing each text a second time just to check for an empty array.
    positions = docs.select("doc_id", _extract_words()).select(
        "*", posexplode_outer("words").alias("start", "word")
    )
    first_word_matches = positions.join(
        broadcast(first_word_keys),
        xxhash64(_ascii_lower(col("word"))) == col("opening"),
    )
    doc_boundary_hash = xxhash64(
        "opening", "length", _ascii_lower(get("words", start + length - 1))
    )
    candidates = first_word_matches.join(
        broadcast(boundary_hashes), doc_boundary_hash == col("ends"), "left_semi"
    ).select(
        "doc_id",
        start,
        length,
        _ascii_lower(array_join(F.slice("words", start + 1, length), " ")).alias(
            "seen"
        ),
    )
    hash_matches = candidates.join(broadcast(windows), xxhash64("seen") == col("hash"))
    # Use null-safe equality: with `=`, Spark would infer a not-null filter that builds the n-gram at every position.
    return hash_matches.filter("seen <=> window").select(
        "doc_id", start, length, "window_id"
    )
