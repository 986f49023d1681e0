"""Remove lines that recur across many sites, such as menus, banners and licence lines. Built-in functions only.

Boilerplate is detected by distinct site count rather than frequency, since a site may freely repeat its own content.
Each line gets a HyperLogLog sketch of its sites. Sketches merge before and after the shuffle, so even a line on a third
of all pages takes a few kilobytes. Exact counts are computed only for estimates too close to the threshold to trust.
"""

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_join,
    array_size,
    btrim,
    coalesce,
    col,
    collect_list,
    count_distinct,
    hll_sketch_agg,
    hll_sketch_estimate,
    lit,
    md5,
    posexplode,
    split,
    unhex,
    when,
    xxhash64,
)

from martloom.llm.corpus import (
    Materializer,
    deduplicate_by_key,
    join_document_results,
    workspace,
)
from martloom.llm.spans import (
    total_span_length,
    merged_spans,
    spans_or_empty,
    exclude_spans,
)
from martloom.storage.scratch import broadcast_if_small, materialize

INLINE_WHITESPACE = " \t\x0b\x0c\r"

# Skip the exact count when the estimate is more than this many standard errors from the threshold.
ERROR_MARGIN_SIGMAS = 6


def remove_boilerplate(
    docs: DataFrame, site: Column | str, min_sites: int = 5, sketch_bits: int = 12
) -> DataFrame:
    """Remove lines that occur on at least `min_sites` distinct sites from each document.

    Adds `n_lines`, `n_removed` and `removed_lines` (spans of line numbers). Text is split on line feeds, and lines are
    trimmed for comparison. Blank lines are always kept. Documents with a null `site` are cleaned but do not contribute
    to site counts. A document with all lines removed is kept with empty text; null text stays null and has zero
    lines. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    docs = deduplicate_by_key(docs)
    lines = _hash_lines(docs, col(site) if isinstance(site, str) else site)
    with workspace(docs.sparkSession) as checkpoint:
        lines = checkpoint(lines, "lines")
        boilerplate = checkpoint(
            _find_boilerplate_hashes(
                lines.filter("site IS NOT NULL"), min_sites, sketch_bits, checkpoint
            ),
            "boilerplate",
        )
        removed = lines.join(broadcast_if_small(boilerplate), "line", "left_semi")
        removed = removed.groupBy("doc_id").agg(
            merged_spans(collect_list("number")).alias("spans")
        )
        return join_document_results(
            docs,
            materialize(removed, "removed-lines"),
            lambda result: _build_cleaned_columns(result.spans),
        )


def _hash_lines(docs: DataFrame, site: Column) -> DataFrame:
    docs_with_site = docs.select(
        "doc_id", "text", when(site.isNotNull(), xxhash64(site)).alias("site")
    )
    lines = docs_with_site.select(
        "doc_id", "site", posexplode(split("text", "\n")).alias("number", "line")
    )
    lines = lines.withColumn("line", btrim("line", lit(INLINE_WHITESPACE))).filter(
        "line != ''"
    )
    return lines.withColumn("line", unhex(md5("line")))


def _find_boilerplate_hashes(
    lines: DataFrame, min_sites: int, sketch_bits: int, checkpoint: Materializer
) -> DataFrame:
    """Return the hashes of lines that occur on at least `min_sites` distinct sites."""
    margin = 1 + ERROR_MARGIN_SIGMAS * min_sites * 1.04 / math.sqrt(1 << sketch_bits)
    n_sites = col("sites")
    estimates = lines.groupBy("line").agg(
        hll_sketch_estimate(hll_sketch_agg("site", sketch_bits)).alias("sites")
    )
    estimates = checkpoint(estimates.filter(n_sites >= min_sites - margin), "spread")
    borderline = broadcast_if_small(
        estimates.filter(n_sites <= min_sites + margin).select("line")
    )
    exact_counts = (
        lines.join(borderline, "line", "left_semi")
        .groupBy("line")
        .agg(count_distinct("site").alias("sites"))
    )
    return (
        estimates.filter(n_sites > min_sites + margin)
        .union(exact_counts.filter(n_sites >= min_sites))
        .select("line")
    )


def _build_cleaned_columns(spans: Column) -> dict[str, Column]:
    lines = split("text", "\n")
    return {
        "text": when(spans.isNull(), col("text")).otherwise(
            array_join(exclude_spans(lines, spans), "\n")
        ),
        "n_lines": coalesce(array_size(lines), lit(0)).cast("bigint"),
        "n_removed": total_span_length(spans),
        "removed_lines": spans_or_empty(spans),
    }
