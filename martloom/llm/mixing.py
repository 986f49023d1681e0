"""Mixing the sources of a corpus to target weights, with exact budgets of words. Built-in functions only.

A source gives its budget in epochs: all its documents as often as they fit, and then the start of a pseudo-random
order of them. Hash keys are uniform, so their leading bits cut that order into even ranges without any sampling.
The running sum of a source is the sum of its earlier ranges plus a running sum within one range, so no task sorts
more than a range, however large the source.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    asc_nulls_last,
    coalesce,
    col,
    explode,
    floor,
    greatest,
    least,
    lit,
    regexp_count,
    row_number,
    sequence,
    shiftright,
    split,
    struct,
    transform,
    try_divide,
    when,
    xxhash64,
)

from martloom.llm.corpus import (
    deduplicate_by_key,
    unique_column_name,
    with_derived,
    join_document_results,
    workspace,
)
from martloom.storage.scratch import materialize

RANGE_BITS = 12


def named_weights(
    weights: Mapping[str | None, float], otherwise: float = 0.0
) -> Column:
    """The weight of each source from a table of names; the key None names the documents without a source."""
    named = [
        when(col("source").eqNullSafe(name), float(weight))
        for name, weight in weights.items()
    ]
    return coalesce(*named, lit(float(otherwise)))


def cyclic_weights(weights: Sequence[float]) -> Column:
    """Deal out `weights` in turn to the sources in code point order, with null last."""
    turn = row_number().over(Window.orderBy(asc_nulls_last("source"))) - 1
    return lit([float(weight) for weight in weights])[turn % len(weights)]


def plan_mix(
    docs: DataFrame,
    weight: Column,
    share: float = 1.0,
    max_epochs: float = 3,
    seed: int = 0,
) -> DataFrame:
    """Per document: `doc_id`, `size`, `source_size`, `target`, `taken` and `source`.

    Sizes are counts of words between ASCII white space. The sources share `share` of all words by `weight`, an
    expression over `source` and `source_size`. No target exceeds `max_epochs` times its source; the excess goes to
    the others by weight. `taken` counts repeats, and sums per source to exactly its rounded target, so one document
    of each source may be taken in part.

    Null is a source like any other. A source without positive weight gives nothing, nor does a document without
    words. Rows without an id are left out, and rows that share one count once. The result depends on `seed` alone,
    not on the partitioning.
    """
    size = coalesce(regexp_count("text", lit(r"\S+")), lit(0)).cast("bigint")
    key = xxhash64(col("doc_id").cast("bigint"), lit(seed))
    with workspace(docs.sparkSession) as keep:
        sized = keep(
            deduplicate_by_key(docs).select("doc_id", "source", size.alias("size")),
            "sizes",
        )
        sized = sized.withColumns(
            {"key": key, "range": shiftright(key, 64 - RANGE_BITS)}
        )
        totals = keep(
            sized.groupBy("source", "range").agg(F.sum("size").alias("size")), "ranges"
        )
        sources = totals.groupBy("source").agg(F.sum("size").alias("source_size"))

        earlier_ranges = _exclusive_cumsum(
            "size", Window.partitionBy("source").orderBy("range")
        )
        starts = totals.select("source", "range", earlier_ranges.alias("range_start"))
        starts = _with_null_safe_source_key(starts).join(
            _with_null_safe_source_key(
                _allocate_budgets(sources, weight, share, max_epochs)
            ),
            "origin",
        )
        placed = _with_null_safe_source_key(sized).join(starts, ["origin", "range"])

        in_range = _exclusive_cumsum(
            "size", Window.partitionBy("origin", "range").orderBy("key", "doc_id")
        )
        last_epoch = greatest(
            least("size", col("rest") - col("range_start") - in_range), lit(0)
        )
        taken = (col("epochs") * col("size") + last_epoch).alias("taken")
        return materialize(
            placed.select(
                "doc_id", "size", "source_size", "target", taken, "origin.source"
            ),
            "mix",
        )


def apply_mix(docs: DataFrame, plan: DataFrame, epoch: str = "epoch") -> DataFrame:
    """One row for each time that `plan` takes a document, numbered from 0 in the column `epoch`.

    A document that is taken in part ends after its last taken word.
    """

    def portions(planned: Column) -> Column:
        starts = sequence(lit(0).cast("bigint"), planned.taken - 1, planned["size"])
        cuts = transform(
            starts,
            lambda start: when(
                planned.taken - start < planned["size"], planned.taken - start
            ),
        )
        return transform(
            cuts,
            lambda words, index: struct(index.alias("epoch"), words.alias("words")),
        )

    def portion_columns(portion: Column) -> dict[str, Column]:
        shortened = array_join(
            F.slice(split("text", r"(?<=\S)(?=\s)"), 1, portion.words.cast("int")), ""
        )
        return {
            "text": when(portion.words.isNull(), col("text")).otherwise(shortened),
            epoch: portion.epoch,
        }

    name = unique_column_name(docs, "portions")
    wanted = plan.filter("taken > 0").select("doc_id", "size", "taken")
    planned = join_document_results(
        deduplicate_by_key(docs), wanted, lambda found: {name: portions(found)}
    )
    return with_derived(planned, explode(name), portion_columns).drop(name)


def _exclusive_cumsum(column: str | Column, order: WindowSpec) -> Column:
    return coalesce(
        F.sum(column).over(order.rowsBetween(Window.unboundedPreceding, -1)), lit(0)
    )


def _with_null_safe_source_key(rows: DataFrame) -> DataFrame:
    """Wrap `source` in the struct `origin`, in which null joins with null."""
    return rows.withColumn("origin", struct("source")).drop("source")


def _allocate_budgets(
    sources: DataFrame, weight: Column, share: float, max_epochs: float
) -> DataFrame:
    """Each source's `target`, and its budget as whole `epochs` plus a `rest` of words. Works on a row per source.

    Sources reach their limits in the order of limit per weight. Supposing that just the first few do gives the others
    a number of words per weight. No such guess is too high and one is right, so the greatest is the true one.
    """
    limit = when(col("weight") > 0, col("source_size") * float(max_epochs)).otherwise(
        0.0
    )
    sources = sources.withColumn(
        "weight", greatest(weight.cast("double"), lit(0.0))
    ).withColumn("limit", limit)
    filling = Window.orderBy(try_divide("limit", "weight"), "source")
    everything = filling.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    open_words = F.sum("source_size").over(everything) * float(
        share
    ) - _exclusive_cumsum("limit", filling)
    open_weight = F.sum("weight").over(everything) - _exclusive_cumsum(
        "weight", filling
    )
    sources = sources.withColumn("guess", try_divide(open_words, open_weight))
    sources = sources.withColumn(
        "target", least("limit", F.max("guess").over(everything) * col("weight"))
    )
    return sources.withColumn(
        "budget", least(floor(col("target") + 0.5), floor("limit"))
    ).selectExpr(
        "source",
        "source_size",
        "target",
        "budget DIV greatest(source_size, 1) AS epochs",
        "budget % greatest(source_size, 1) AS rest",
    )
