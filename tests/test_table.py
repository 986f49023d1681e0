"""Tests for table storage: partition-level writes and recovery from interrupted writes."""

import shutil
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import raise_error

from martloom.storage.scratch import materialize, create_scratch_dir
from martloom.storage.table import Partitioning, Table, TableSpec
from tests.support import list_data_files, get_parent_dirs, corrupt_data_files, stop_at

MONTHLY_SPEC = TableSpec(
    "dws",
    "readings",
    {"id": "bigint", "dt": "date", "value": "int"},
    ("id",),
    Partitioning("month", "dt"),
)
JANUARY = date(2025, 1, 5)
EARLY_FEBRUARY = date(2025, 2, 3)
LATE_FEBRUARY = date(2025, 2, 20)
MARCH = date(2025, 3, 1)
INITIAL_ROWS = [
    (1, JANUARY, 10),
    (2, EARLY_FEBRUARY, 20),
    (3, LATE_FEBRUARY, 30),
    (4, MARCH, 40),
]


@pytest.fixture
def frame(spark):
    return lambda rows: spark.createDataFrame(rows, "id bigint, dt date, value int")


@pytest.fixture
def table(warehouse, frame):
    warehouse[MONTHLY_SPEC].overwrite(frame(INITIAL_ROWS))
    return warehouse[MONTHLY_SPEC]


def content(df):
    return sorted(map(tuple, df.collect()))


def test_read_fails_for_missing_table_but_succeeds_for_empty_table(warehouse, frame):
    with pytest.raises(AnalysisException):
        warehouse[MONTHLY_SPEC].read()
    assert warehouse[MONTHLY_SPEC].current().isEmpty()
    warehouse[MONTHLY_SPEC].overwrite(frame([]))
    assert warehouse[MONTHLY_SPEC].read().columns == ["id", "dt", "value"]


def test_upsert_moves_row_between_partitions_and_preserves_other_partitions(
    table, frame
):
    february_files = {
        name for name in list_data_files(table) if name.startswith("month=202502")
    }
    for _ in range(2):
        table.upsert(frame([(1, MARCH, 11), (5, MARCH, 50)]))
        assert content(table.read()) == [
            (1, MARCH, 11),
            *INITIAL_ROWS[1:],
            (5, MARCH, 50),
        ]
    assert february_files <= list_data_files(table)


def test_merge_can_delete_without_inserting(table, frame):
    table.merge(frame([]), replacing=frame(INITIAL_ROWS[:2]).select("id"))
    assert content(table.read()) == INITIAL_ROWS[2:]


def test_replace_days_keeps_earlier_days_and_drops_days_missing_from_input(
    table, frame
):
    table.replace_days(frame([(9, date(2025, 2, 10), 90)]), date(2025, 2, 10))
    assert content(table.read()) == [*INITIAL_ROWS[:2], (9, date(2025, 2, 10), 90)]


def test_insert_missing_adds_each_key_once(table, frame):
    for _ in range(2):
        table.insert_missing(frame([(1, JANUARY, 99), (6, JANUARY, 60)]))
    assert content(table.read()) == [*INITIAL_ROWS, (6, JANUARY, 60)]


def test_weekly_partitions_are_ordered_across_year_boundary(warehouse, frame):
    weekly_table = warehouse[
        replace(MONTHLY_SPEC, partitioning=Partitioning("week", "dt"))
    ]
    rows = [
        (1, date(2024, 12, 29), 0),
        (2, date(2024, 12, 31), 0),
        (3, date(2025, 1, 2), 0),
        (4, date(2025, 1, 6), 0),
    ]
    weekly_table.overwrite(frame(rows))
    assert (
        content(weekly_table.read_days(date(2024, 12, 30), date(2025, 1, 5)))
        == rows[1:3]
    )


def test_failed_rewrite_leaves_table_unchanged(warehouse, table):
    with pytest.raises(Exception, match="no value"):
        table.rewrite(table.current().withColumn("value", raise_error("no value")))
    assert content(table.current()) == INITIAL_ROWS
    assert not (warehouse.root / "_meta/dws/readings/rewrites").names()


def test_next_writer_completes_rewrite_interrupted_during_partition_swap(table, frame):
    with stop_at(Table, "_publish"):
        table.upsert(frame([(2, EARLY_FEBRUARY, 21)]))
    # Simulate the worst-case crash in Spark's commit: the old partition is deleted but not yet replaced.
    shutil.rmtree(Path(table.location.path) / "month=202502")

    table.upsert(frame([(3, LATE_FEBRUARY, 31)]))
    expected = [
        INITIAL_ROWS[0],
        (2, EARLY_FEBRUARY, 21),
        (3, LATE_FEBRUARY, 31),
        INITIAL_ROWS[3],
    ]
    assert content(table.read()) == expected
    assert content(table.current()) == expected


def test_append_ignores_stale_task_output_from_killed_job(table, frame):
    table_dir = Path(table.location.path)
    shutil.copytree(
        table_dir / "month=202501",
        table_dir / "_temporary/0/task_202501010000_0001_m_000000/month=202412",
    )
    table.append(frame([(7, MARCH, 70)]))
    assert content(table.read()) == [*INITIAL_ROWS, (7, MARCH, 70)]


def test_failed_overwrite_leaves_table_unchanged(table, frame):
    with pytest.raises(Exception, match="no value"):
        table.overwrite(
            frame(INITIAL_ROWS).withColumn("value", raise_error("no value"))
        )
    assert content(table.read()) == INITIAL_ROWS


def test_id_range_partitions_depend_only_on_id_and_are_pruned_on_lookup(
    warehouse, frame
):
    table = warehouse[
        replace(MONTHLY_SPEC, partitioning=Partitioning("id_range", "id", id_bits=4))
    ]
    table.overwrite(frame([(key, MARCH, 0) for key in range(20)]))
    table.upsert(frame([(key, MARCH, 1) for key in range(-1, 40)]))
    assert table.location.names() == [
        "id_range=0",
        "id_range=1",
        "id_range=2",
        "id_range=4095",
    ]
    assert content(table.read()) == [(key, MARCH, 1) for key in range(-1, 40)]

    corrupt_data_files(table, sparing="id_range=1")
    assert content(table.matching(frame([(17, None, None)]).select("id"))) == [
        (17, MARCH, 1)
    ]


def test_day_subpartitions_are_replaced_individually_and_readable_with_monthly_spec(
    warehouse, frame
):
    daily_table = warehouse[
        replace(MONTHLY_SPEC, partitioning=Partitioning("day", "dt", inside="month"))
    ]
    daily_table.overwrite(frame(INITIAL_ROWS))
    files_before = list_data_files(daily_table)
    daily_table.upsert(frame([(2, MARCH, 21)]))
    assert get_parent_dirs(files_before - list_data_files(daily_table)) == {
        "month=202502/day=20250203",
        "month=202503/day=20250301",
    }
    assert content(warehouse[MONTHLY_SPEC].read_days(EARLY_FEBRUARY)) == [
        (2, MARCH, 21),
        *INITIAL_ROWS[2:],
    ]


def test_once_reruns_failed_step_and_skips_completed_step(warehouse):
    calls = []
    with pytest.raises(ZeroDivisionError):
        warehouse.once("step", lambda: 1 / 0)
    for _ in range(2):
        warehouse.once("step", lambda: calls.append("ran"))
    assert calls == ["ran"]


def test_scratch_dirs_are_unique_and_under_shared_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir", None)
    if checkpoint_dir:
        assert create_scratch_dir(spark, "test").startswith(checkpoint_dir)
    assert create_scratch_dir(spark, "test") != create_scratch_dir(spark, "test")


def test_materialized_df_is_unaffected_by_source_overwrite(table, frame):
    materialized_df = materialize(table.read(), "copy")
    table.overwrite(frame([]))
    assert content(materialized_df) == INITIAL_ROWS
