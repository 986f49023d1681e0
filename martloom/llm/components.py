"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, greatest, least, when

from martloom.llm.corpus import Materializer
from martloom.operators.combining import aggregate_for_skew_join


def find_connected_components(pairs: DataFrame, checkpoint: Materializer) -> DataFrame:
    """Convert edges (`one`, `other`) to (`node`, `root`) for each non-root node. A root is its component's minimum.

    The number of iterations is logarithmic in component size. Neighbours are only ever aggregated to their minimum,
    map-side before the shuffle, so a high-degree node's edges are never collected in a single task.
    """
    edges = pairs.select(
        greatest("one", "other").alias("node"), least("one", "other").alias("root")
    )
    edges = checkpoint(edges.filter("node != root").distinct(), "edges")
    while not _is_star_forest(edges):
        edges = checkpoint(_small_star(_large_star(edges)), "edges")
    return edges


def _min_neighbour(edges: DataFrame, join_key: str) -> DataFrame:
    return aggregate_for_skew_join(edges, "node", F.min("root")).toDF(
        join_key, "lowest"
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return edges.join(_min_neighbour(edges, "root"), "root", "left").select(
        "node", coalesce("lowest", "root").alias("root")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    child_node = when(col("root") == col("lowest"), col("node")).otherwise(col("root"))
    edges_with_min = edges.join(_min_neighbour(edges, "node"), "node")
    return edges_with_min.select(
        child_node.alias("node"), col("lowest").alias("root")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    endpoints = edges.selectExpr(
        "stack(2, node, true, root, false) AS (end, is_larger)"
    )
    return (
        not endpoints.groupBy("end")
        .agg(expr("bool_or(is_larger) AND count(*) > 1 AS open"))
        .filter("open")
        .count()
    )
