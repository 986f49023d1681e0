"""Vectorized scorers and conditions for `matching`. Each compares a block of queries with a block of items."""

from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from martloom.operators.terms import TermFinder

# A scorer prepares a block of queries and returns a function that maps items to a queries x items score matrix.
Scorer = Callable[[pa.Table], Callable[[pa.Table], np.ndarray]]
# A condition returns a boolean queries x items mask.
Condition = Callable[[pa.Table, pa.Table], np.ndarray]

NO_MATCH = -np.inf


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty column of equal-dimension vectors to a float64 matrix with one row per vector."""
    return np.array(pc.list_flatten(vectors), np.float64).reshape(len(vectors), -1)


def as_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Like `as_matrix`, but L2-normalize every row."""
    matrix = as_matrix(vectors)
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def round_half_up(values: np.ndarray, decimals: int) -> np.ndarray:
    """Round as SQL does: halves away from zero, and no negative zero."""
    scale = 10.0**decimals
    return np.trunc(values * scale + np.copysign(0.5, values)) / scale + 0.0


def cosine(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Score pairs by the cosine similarity of their `vector` columns."""
    query_matrix = as_unit_matrix(queries["vector"])
    return lambda items: query_matrix @ as_unit_matrix(items["vector"]).T


def dot_product(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
    """Score pairs by the dot product of their `vector` columns."""
    query_matrix = as_matrix(queries["vector"])
    return lambda items: query_matrix @ as_matrix(items["vector"]).T


def term_count_scorer(*text_columns: str) -> Scorer:
    """Build a scorer that counts how many of the query's `terms` occur in the item. A match needs at least one.

    Items must have either a precomputed `terms` array column or the `text_columns` to search.
    """

    def prepare(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        query_terms = pc.list_flatten(queries["terms"]).unique()
        get_finder = cache(lambda: TermFinder(query_terms))

        def score(items: pa.Table) -> np.ndarray:
            has_terms = "terms" in items.column_names
            item_terms = (
                items["terms"]
                if has_terms
                else get_finder().find(*(items[name] for name in text_columns))
            )
            vocabulary = pc.list_flatten(item_terms).unique()
            counts = (
                _occurrence_matrix(queries["terms"], vocabulary)
                @ _occurrence_matrix(item_terms, vocabulary).T
            )
            return np.where(counts > 0, counts.astype(np.float64), NO_MATCH)

        return score

    return prepare


def filtered_scorer(scorer: Scorer, *conditions: Condition) -> Scorer:
    """Restrict `scorer` to pairs that meet all `conditions`. Items that qualify for no query are not scored."""

    def prepare(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        score = scorer(queries)

        def score_filtered(items: pa.Table) -> np.ndarray:
            pair_mask = np.logical_and.reduce(
                [condition(queries, items) for condition in conditions]
            )
            item_mask = pair_mask.any(axis=0)
            if item_mask.all():
                return np.where(pair_mask, score(items), NO_MATCH)
            scores = np.full(pair_mask.shape, NO_MATCH)
            if item_mask.any():
                scores[:, item_mask] = np.where(
                    pair_mask[:, item_mask], score(items.filter(item_mask)), NO_MATCH
                )
            return scores

        return score_filtered

    return prepare


def cell_filtered_scorer(scorer: Scorer) -> Scorer:
    """Restrict `scorer` to items whose `cell_id` is in the query's `cells`. Other pairs are not scored."""

    def prepare(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        cells = pc.list_flatten(queries["cells"]).to_numpy()
        order = np.argsort(cells)
        cells, query_indices = (
            cells[order],
            pc.list_parent_indices(queries["cells"]).to_numpy()[order],
        )
        query_data = queries.drop_columns("cells").combine_chunks()

        def score(items: pa.Table) -> np.ndarray:
            scores = np.full((len(queries), len(items)), NO_MATCH)
            item_cells = items["cell_id"].to_numpy()
            for cell in np.unique(item_cells):
                rows = query_indices[
                    np.searchsorted(cells, cell) : np.searchsorted(cells, cell, "right")
                ]
                if len(rows):
                    scores[np.ix_(rows, item_cells == cell)] = scorer(
                        query_data.take(rows)
                    )(items.filter(item_cells == cell))
            return scores

        return score

    return prepare


def boosted_scorer(
    scorer: Scorer, decimals: int, condition: Condition, factor: float
) -> Scorer:
    """Wrap `scorer` to round scores to `decimals`, then multiply them by `factor` where `condition` holds."""

    def prepare(queries: pa.Table) -> Callable[[pa.Table], np.ndarray]:
        score = scorer(queries)
        return lambda items: round_half_up(score(items), decimals) * np.where(
            condition(queries, items), factor, 1
        )

    return prepare


def _is_null(column: pa.ChunkedArray) -> np.ndarray:
    return column.is_null().to_numpy()[:, None]


def _equality_matrix(
    query_values: pa.ChunkedArray, item_values: pa.ChunkedArray
) -> np.ndarray:
    distinct_values = query_values.unique().drop_null()
    query_codes = pc.index_in(query_values, distinct_values).fill_null(-1).to_numpy()
    return (
        query_codes[:, None]
        == pc.index_in(item_values, distinct_values).fill_null(-2).to_numpy()
    )


def equals(column: str) -> Condition:
    """Match pairs where the item's `column` equals the query's, or the query's value is null."""
    return lambda queries, items: _equality_matrix(
        queries[column], items[column]
    ) | _is_null(queries[column])


def differs(column: str) -> Condition:
    """Match pairs where the item's `column` differs from the query's, or the query's value is null."""
    return lambda queries, items: ~_equality_matrix(queries[column], items[column])


def between(column: str, lower_col: str, upper_col: str) -> Condition:
    """Match pairs where the item's `column` is within the query's inclusive bounds. Null means unbounded."""

    def condition(queries: pa.Table, items: pa.Table) -> np.ndarray:
        values = items[column]
        if pa.types.is_decimal(values.type):
            # Cast via string, because Arrow's direct cast can miss the nearest double by one digit.
            values = values.cast(pa.string()).cast(pa.float64())
        values = values.to_numpy()
        # Null bounds become NaN or NaT, for which both comparisons are always false.
        return ~(
            (values < queries[lower_col].to_numpy()[:, None])
            | (values > queries[upper_col].to_numpy()[:, None])
        )

    return condition


def _occurrence_matrix(
    lists: pa.Array | pa.ChunkedArray, elements: pa.Array
) -> np.ndarray:
    """Count the occurrences of each element (column) in each list (row)."""
    counts = np.zeros((len(lists), len(elements) + 1), np.float32)
    element_indices = pc.index_in(pc.list_flatten(lists), elements).fill_null(
        len(elements)
    )
    np.add.at(
        counts,
        (pc.list_parent_indices(lists).to_numpy(), element_indices.to_numpy()),
        1,
    )
    return counts[:, :-1]


def overlaps(column: str) -> Condition:
    """Match pairs whose arrays in `column` share a non-null element, or where the query's array is null."""

    def condition(queries: pa.Table, items: pa.Table) -> np.ndarray:
        elements = pc.list_flatten(queries[column]).unique().drop_null()
        overlap_counts = (
            _occurrence_matrix(queries[column], elements)
            @ _occurrence_matrix(items[column], elements).T
        )
        return (overlap_counts > 0) | _is_null(queries[column])

    return condition
