"""Helpers for building small tables and comparing results."""

import math
from contextlib import contextmanager
from pathlib import Path

import duckdb
import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from martloom.sources.schemas import SOURCE_TABLES, to_ddl


class SqlExtract:
    """An extract directory with its tables registered as views in an in-process DuckDB database."""

    def __init__(self, folder):
        self.folder = str(folder)
        self.connection = duckdb.connect()
        for table_name in SOURCE_TABLES:
            self.connection.read_parquet(
                f"{self.folder}/{table_name}.parquet"
            ).create_view(table_name)

    def sql(self, statement):
        return self.connection.sql(statement).to_arrow_table()

    def rows(self, statement):
        return self.sql(statement).to_pylist()


def make_arrow_table(table_name, rows):
    """Build an Arrow table from dicts using the source table's schema. Omitted columns are null."""
    return pa.Table.from_pylist(
        rows, to_arrow_schema(StructType.fromDDL(to_ddl(SOURCE_TABLES[table_name])))
    )


def make_source_df(spark, table_name, rows):
    return spark.createDataFrame(
        make_arrow_table(table_name, rows),
        StructType.fromDDL(to_ddl(SOURCE_TABLES[table_name])),
    )


def write_extract(folder, rows_by_table):
    """Write an extract with the given rows, leaving all other source tables empty."""
    Path(folder).mkdir(exist_ok=True)
    for table_name in SOURCE_TABLES:
        pq.write_table(
            make_arrow_table(table_name, rows_by_table.get(table_name, [])),
            Path(folder) / f"{table_name}.parquet",
        )
    return str(folder)


def records(rows):
    """Convert a Spark DataFrame or Arrow table to a list of dicts. Lists are returned unchanged."""
    if isinstance(rows, list):
        return rows
    return (rows if isinstance(rows, pa.Table) else rows.toArrow()).to_pylist()


def _is_close(left, right):
    if isinstance(left, float) and isinstance(right, float):
        return math.isclose(left, right, rel_tol=1e-11, abs_tol=1e-12) or (
            math.isnan(left) and math.isnan(right)
        )
    if isinstance(left, list) and isinstance(right, list):
        return len(left) == len(right) and all(map(_is_close, left, right))
    return type(left) is type(right) and left == right


def assert_same_rows(actual, expected):
    """Assert that columns and rows match, ignoring row order and floating-point rounding error."""

    def sort_rows(rows):
        return sorted(
            records(rows),
            key=lambda row: [repr(v) for v in row.values() if not isinstance(v, float)],
        )

    actual = sort_rows(actual)
    expected = sort_rows(expected)
    assert len(actual) == len(expected)
    for actual_row, expected_row in zip(actual, expected):
        assert list(actual_row) == list(expected_row)
        assert _is_close(
            list(actual_row.values()), list(expected_row.values())
        ), f"{actual_row} is not {expected_row}"


def assert_rows_within_tolerance(actual, expected, keys, column, rel_tol):
    """Like `assert_same_rows`, but `column` may differ by the larger of `rel_tol` (relative) and 2 (absolute)."""
    expected_by_key = {
        tuple(row[key] for key in keys): row for row in records(expected)
    }
    actual = records(actual)
    assert len(actual) == len(expected_by_key)
    for row in actual:
        expected_row = expected_by_key[tuple(row[key] for key in keys)]
        assert abs(row[column] - expected_row[column]) <= max(
            2, rel_tol * expected_row[column]
        )
        assert row | {column: expected_row[column]} == expected_row


def assert_unit_vectors(vectors, dim=64):
    for vector in vectors:
        assert len(vector) == dim
        assert np.linalg.norm(vector) == pytest.approx(1, abs=1e-5)


def group_by_key(rows, key):
    groups = {}
    for row in records(rows):
        groups.setdefault(row[key], []).append(row)
    return groups


def recall(actual, expected, eligible_pairs, query_key, item_key, score_col):
    """Validate ranked results against the scores in `eligible_pairs` and return tie-aware recall of `expected`."""
    actual_by_query = group_by_key(actual, query_key)
    expected_by_query = group_by_key(expected, query_key)
    true_scores = {
        (row[query_key], row[item_key]): row[score_col]
        for row in records(eligible_pairs)
    }
    assert {key: len(rows) for key, rows in actual_by_query.items()} == {
        key: len(rows) for key, rows in expected_by_query.items()
    }
    hits = []
    for key, rows in actual_by_query.items():
        rows.sort(key=lambda row: (-row[score_col], row[item_key]))
        assert [row["rank"] for row in rows] == list(range(1, len(rows) + 1))
        assert len({row[item_key] for row in rows}) == len(rows)
        for row in rows:
            assert (key, row[item_key]) in true_scores, f"{row} is not eligible"
            assert (
                abs(row[score_col] - true_scores[key, row[item_key]]) < 1e-5
            ), f"{row} has a false score"
        hits += [
            row[score_col]
            >= min(expected_row[score_col] for expected_row in expected_by_query[key])
            - 1e-5
            for row in rows
        ]
    return np.mean(hits) if hits else 1.0


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stop_at(owner, method, after=False, when=lambda *_: True):
    """Inject a crash just before or after a call to `method`, and assert that the block fails with it."""
    original = getattr(owner, method)

    def inject_crash(*args, **kwargs):
        if not when(*args):
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise SimulatedCrash("stopped for the test")

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped for the test"
    ):
        patch.setattr(owner, method, inject_crash)
        yield


def list_data_files(table):
    """Return the paths of a table's Parquet files, relative to the table directory."""
    table_dir = Path(table.location.path)
    return {str(path.relative_to(table_dir)) for path in table_dir.rglob("*.parquet")}


def get_parent_dirs(paths):
    return {path.rpartition("/")[0] for path in paths}


def corrupt_data_files(table, sparing=None):
    """Overwrite a table's data files with invalid bytes so reads fail, skipping the `sparing` directory."""
    for path in list_data_files(table):
        if get_parent_dirs([path]) != {sparing}:
            (Path(table.location.path) / path).write_bytes(b"spoiled for the test")
