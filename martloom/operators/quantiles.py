"""Exact quantiles without a global sort."""

from collections import defaultdict
from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    greatest,
    percentile_approx,
    when,
)

SKETCH_ACCURACY = 10_000


def compute_quantiles(
    df: DataFrame, num_bins: int, accuracy: int = SKETCH_ACCURACY
) -> dict[str, list[Any]]:
    """Return, per metric, the cut points that split non-null (`metric`, `value`) rows into equal-frequency bins.

    For a metric with n values, cut point j is exactly the ceil(j * n / num_bins)-th smallest. A quantile sketch
    gives a narrow interval around each cut point. Values outside the intervals are then rounded up to the next one,
    which preserves the cut points and leaves a histogram of about 4 / `accuracy` of the values per cut point for
    the cumulative count. `df` is read twice.
    """
    cut_indices = range(1, num_bins)

    def estimate_quantiles(offset: float):
        probabilities = [min(max(j / num_bins + offset, 0.0), 1.0) for j in cut_indices]
        return percentile_approx("value", probabilities, accuracy)

    bounds = df.groupBy("metric").agg(
        count("*").alias("total"),
        estimate_quantiles(-2 / accuracy).alias("lows"),
        estimate_quantiles(2 / accuracy).alias("highs"),
    )
    value = col("value")
    clamped_value = coalesce(
        *(
            when(value <= col("highs")[j - 1], greatest(value, col("lows")[j - 1]))
            for j in cut_indices
        )
    )
    # The bounds have one row per metric, so they are safe to broadcast.
    histogram = (
        df.join(broadcast(bounds), "metric")
        .groupBy("metric", "total", clamped_value.alias("value"))
        .count()
        .withColumn(
            "reached",
            F.sum("count").over(
                Window.partitionBy("metric").orderBy(value.asc_nulls_last())
            ),
        )
    )
    quantiles = histogram.groupBy("metric").agg(
        array(
            *(
                F.min(when(col("reached") * num_bins >= col("total") * j, value))
                for j in cut_indices
            )
        )
    )
    return defaultdict(list, quantiles.collect())
