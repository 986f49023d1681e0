"""Expressions over vector columns (`array<float>`). All arithmetic is in double precision."""

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import concat_ws, expr, lit, xxhash64

VECTOR_WIDTH = 64


def _sum_over_pairs(a: str, b: str, term: str) -> str:
    return f"aggregate(zip_with({a}, {b}, (x, y) -> {term}), 0D, (total, term) -> total + term)"


def _dot(a: str, b: str) -> str:
    return _sum_over_pairs(a, b, "double(x) * double(y)")


def _is_finite(vector: str) -> str:
    # array_contains returns null for an array with a null and no NaN. Unlike higher-order functions,
    # these three calls support codegen, which matters because this check runs on every stored vector.
    return (
        f"coalesce(NOT array_contains({vector}, float('NaN')) AND array_max({vector}) < float('inf')"
        f" AND array_min({vector}) > float('-inf'), false)"
    )


def _if_comparable(a: str, b: str, metric_sql: str) -> str:
    return f"CASE WHEN size({a}) = size({b}) AND {_is_finite(a)} AND {_is_finite(b)} THEN {metric_sql} END"


def _cosine(a: str, b: str) -> str:
    return _if_comparable(
        a, b, f"try_divide({_dot(a, b)}, sqrt({_dot(a, a)}) * sqrt({_dot(b, b)}))"
    )


def _euclidean(a: str, b: str) -> str:
    squared_distance = _sum_over_pairs(a, b, "pow(double(x) - double(y), 2)")
    return _if_comparable(a, b, f"sqrt({squared_distance})")


def valid_vector_sql(vector: str, width: int = VECTOR_WIDTH) -> str:
    """Build a SQL predicate checking that `vector` is a nonzero vector of `width` finite values."""
    return (
        f"coalesce(size({vector}) = {width} AND {_is_finite(vector)}"
        f" AND (array_max({vector}) > 0 OR array_min({vector}) < 0), false)"
    )


def is_valid_vector(vector: str, width: int = VECTOR_WIDTH) -> Column:
    """Check whether `vector` is a nonzero vector of `width` finite values."""
    return expr(valid_vector_sql(vector, width))


def cosine_similarity(a: str, b: str) -> Column:
    """Return the cosine similarity, or null if the vectors differ in size or either is empty, zero or non-finite."""
    return expr(_cosine(a, b))


def euclidean_distance(a: str, b: str) -> Column:
    """Return the Euclidean distance, or null if the vectors differ in size or either is empty or non-finite."""
    return expr(_euclidean(a, b))


def vector_sum(vector: str, width: int = VECTOR_WIDTH) -> Column:
    """Sum vectors element-wise across rows. Like a regular sum, this uses partial aggregation before the shuffle."""
    return expr(
        "array(" + ", ".join(f"sum({vector}[{index}])" for index in range(width)) + ")"
    )


def fingerprint(vector: str) -> Column:
    """Hash a vector to a deterministic 128-bit key, which is much cheaper to shuffle than the vector itself."""
    return concat_ws(":", F.hex(xxhash64(vector)), F.hex(xxhash64(lit(1), vector)))


def register_vector_functions(spark: SparkSession) -> None:
    """Register `cosine_similarity(a, b)` and `euclidean_distance(a, b)` as temporary Spark SQL functions."""
    for name, build_sql in {
        "cosine_similarity": _cosine,
        "euclidean_distance": _euclidean,
    }.items():
        spark.sql(
            f"CREATE OR REPLACE TEMPORARY FUNCTION {name}(a ARRAY<DOUBLE>, b ARRAY<DOUBLE>) "
            f"RETURNS DOUBLE RETURN {build_sql('a', 'b')}"
        )
