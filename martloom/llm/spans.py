"""Column expressions for spans: sorted, disjoint, zero-based `[start, stop)` ranges of words or lines."""

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_prepend,
    coalesce,
    flatten,
    get,
    lit,
    size,
    sort_array,
    struct,
    transform,
    zip_with,
)

SPANS_TYPE = "array<struct<start: int, stop: int>>"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return `body(value)`, evaluating `value` once. Inside a lambda, Spark would re-evaluate it per element."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def merged_spans(starts: Column, length: int = 1) -> Column:
    """Merge overlapping or adjacent `[start, start + length)` ranges into spans. `starts` need not be sorted."""

    def merge(sorted_starts: Column) -> Column:
        def is_boundary(start: Column, neighbor_index: Column) -> Column:
            return coalesce(
                F.abs(get(sorted_starts, neighbor_index) - start) > length, lit(True)
            )

        first_starts = F.filter(
            sorted_starts, lambda start, index: is_boundary(start, index - 1)
        )
        last_starts = F.filter(
            sorted_starts, lambda start, index: is_boundary(start, index + 1)
        )
        return zip_with(
            first_starts, last_starts, lambda first, last: struct(first, last + length)
        )

    return let(sort_array(starts), merge).cast(SPANS_TYPE)


def spans_or_empty(spans: Column) -> Column:
    """Return `spans`, replacing null with an empty array."""
    return coalesce(spans, F.array().cast(SPANS_TYPE))


def total_span_length(spans: Column) -> Column:
    """Return the number of positions covered by `spans`, or 0 if it is null."""
    return aggregate(
        spans_or_empty(spans),
        lit(0).cast("bigint"),
        lambda acc, span: acc + span.stop - span.start,
    )


def exclude_spans(elements: Column, spans: Column) -> Column:
    """Return the array `elements` without the positions covered by `spans`."""

    def concat_gaps(array: Column) -> Column:
        starts = array_prepend(spans["stop"], 0)
        stops = array_append(spans["start"], size(array))
        return flatten(
            zip_with(
                starts,
                stops,
                lambda start, stop: F.slice(array, start + 1, stop - start),
            )
        )

    return let(elements, concat_gaps)
