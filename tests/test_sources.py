"""Tests for reading extracts, database tables and document files."""

import csv
import io
import json
from unittest.mock import Mock

import pytest
from pyspark.sql.functions import col, lit

from martloom.queries import documents
from martloom.sources import document_files
from martloom.sources.database import read_database_table
from martloom.sources.extract import Extract, SchemaError, read_source
from martloom.sources.schemas import DOCUMENT_SOURCES, USER_INFO
from tests.odd_extract import CSV_HEADER
from tests.support import assert_same_rows, records, make_source_df


@pytest.fixture
def users(spark, small):
    return Extract(spark, small.folder)["ods_user_info"]


def test_schema_error_lists_missing_and_mistyped_columns(spark, users, tmp_path):
    users.drop("city").withColumn("age", col("age").cast("string")).write.parquet(
        str(tmp_path / "users")
    )
    with pytest.raises(
        SchemaError,
        match="age should be int but is string; city should be string but is missing",
    ):
        read_source(spark, str(tmp_path / "users"), "ods_user_info")


def test_extra_columns_are_dropped(spark, users, tmp_path):
    users.select(lit(1).alias("extra"), "*").write.parquet(str(tmp_path / "users"))
    assert read_source(spark, str(tmp_path / "users"), "ods_user_info").columns == list(
        USER_INFO
    )


@pytest.mark.parametrize(
    ("bounds", "tasks"), [((5, 2_500_000), 3), ((1, 10**12), 32), ((None, None), None)]
)
def test_jdbc_read_partitions_by_key_range_and_casts_to_schema(users, bounds, tasks):
    mock_spark = Mock()
    mock_spark.read.load.side_effect = [
        Mock(first=lambda: bounds),
        users.withColumn("is_deleted", lit(True)),
    ]
    # The JDBC URL is a placeholder; no connection is opened.
    df = read_database_table(mock_spark, "ods_user_info", {"url": "jdbc:example:shop"})

    options = mock_spark.read.load.call_args.kwargs
    assert (options.get("lowerBound"), options.get("upperBound")) == bounds
    assert options.get("numPartitions") == tasks
    assert dict(df.dtypes) == USER_INFO


def test_files_on_disk_are_read_whole_and_must_be_utf8(spark, tmp_path):
    (tmp_path / "笔记 1.txt").write_bytes("一\r\n\r\n二".encode())
    # Synthetic test file, deliberately not valid UTF-8.
    (tmp_path / "legacy.txt").write_bytes("你好".encode("gbk"))
    report_df = document_files.build_file_report(
        document_files.parse_files(document_files.read_files(spark, str(tmp_path)))
    )
    assert {
        row.file_name: (row.status, row.success) for row in report_df.collect()
    } == {
        "笔记 1.txt": ("ok", 2),
        "legacy.txt": ("unreadable", 0),
    }


def test_import_report_covers_all_edge_case_files(spark, odd):
    report = {
        row.file_name: tuple(row)[1:]
        for row in documents.document_batch_import(spark, odd.folder).collect()
    }
    assert report == {
        "one.JSON": ("json", "ok", 1, 1, 0),
        "many.json": ("json", "ok", 14, 1, 13),
        "repeated.json": ("json", "ok", 1, 1, 0),
        "nothing.json": ("json", "ok", 0, 0, 0),
        "scalar.json": ("json", "ok", 1, 0, 1),
        **dict.fromkeys(
            ["cut.json", "two-values.json"], ("json", "unreadable", 0, 0, 0)
        ),
        **dict.fromkeys(
            ["constant.json", "empty.json"], ("json", "unreadable", 0, 0, 0)
        ),
        "plain.csv": ("csv", "ok", 6, 2, 4),
        "no-last-break.CSV": ("csv", "ok", 3, 1, 2),
        "header-only.csv": ("csv", "ok", 0, 0, 0),
        **dict.fromkeys(
            ["open-quote.csv", "after-quote.csv"], ("csv", "unreadable", 0, 0, 0)
        ),
        **dict.fromkeys(
            ["other-header.csv", "empty.csv"], ("csv", "unreadable", 0, 0, 0)
        ),
        "notes.v2.TXT": ("txt", "ok", 4, 4, 0),
        "long.txt": ("txt", "ok", 1002, 1002, 0),
        "blank.txt": ("txt", "ok", 0, 0, 0),
        ".txt": ("txt", "ok", 1, 1, 0),
        "backup.json.bak": ("bak", "unsupported", 0, 0, 0),
        "no-ending": ("", "unsupported", 0, 0, 0),
    }


def test_json_import_handles_edge_cases(spark, odd):
    assert sorted(
        map(tuple, documents.import_json_documents(spark, odd.folder).collect())
    ) == [
        ("many.json", 13, "d", "", " c\n\U0001f3d5", "manual", [], "system"),
        ("one.JSON", 0, "d", "", " c\n\U0001f3d5", "api", ["a", "a"], ""),
        ("repeated.json", 0, "", "t", "c", "manual", [], "system"),
    ]


def test_csv_import_handles_edge_cases(spark, odd):
    assert sorted(
        map(tuple, documents.import_csv_documents(spark, odd.folder).collect())
    ) == [
        ("no-last-break.CSV", 2, "a", " t ", '"', "txt", [], "system"),
        ("plain.csv", 0, "a", "", "c\\", "manual", ["x", "y", "x"], "system"),
        ("plain.csv", 1, "b", 't "q"', "1,\n\n2", "log", [], "me"),
    ]


def test_large_csv_file_is_parsed_without_truncation(spark):
    text = 'a "b",\n' * 50_000
    content = (
        f'{CSV_HEADER}\nfirst,t,"'
        + text.replace('"', '""')
        + '",,,\n'
        + "d,t,c,,,\n" * 20_000
    )
    files_df = make_source_df(
        spark, "import_files", [{"file_name": "big.csv", "content": content}]
    )
    valid_df = document_files.filter_valid_documents(
        document_files.parse_files_by_format(files_df, "csv")
    )
    assert valid_df.count() == 20_001
    assert valid_df.filter("doc_index = 0").first().content == text


def _get_files_by_suffix(extract, suffix):
    rows = extract.rows("FROM import_files")
    return [
        (row["file_name"], row["content"])
        for row in rows
        if row["file_name"].lower().endswith(suffix)
    ]


def test_csv_import_matches_stdlib_csv_reader(spark, sample):
    expected = []
    for name, content in _get_files_by_suffix(sample, ".csv"):
        try:
            lines = list(
                filter(None, csv.reader(io.StringIO(content, newline=""), strict=True))
            )
        except csv.Error:
            continue
        for index, fields in enumerate(
            lines[1:] if lines[:1] == [CSV_HEADER.split(",")] else []
        ):
            row = dict(zip(document_files.DOCUMENT_COLUMNS, fields))
            if (
                len(fields) == 6
                and row["doc_id"]
                and row["content"]
                and row["source_type"] in ("", *DOCUMENT_SOURCES)
            ):
                row["tags"] = list(filter(None, row["tags"].split("|")))
                row |= {
                    "source_type": row["source_type"] or "manual",
                    "author": row["author"] or "system",
                }
                expected.append({"file_name": name, "doc_index": index} | row)
    assert expected
    assert_same_rows(documents.import_csv_documents(spark, sample.folder), expected)


def test_imported_json_documents_match_source_files(spark, sample):
    files = dict(_get_files_by_suffix(sample, ".json"))
    imported = records(documents.import_json_documents(spark, sample.folder))
    assert imported
    for row in imported:
        parsed = json.loads(files[row.pop("file_name")])
        source_doc = (parsed if isinstance(parsed, list) else [parsed])[
            row.pop("doc_index")
        ]
        assert (
            row.items()
            <= (
                {"source_type": "manual", "tags": [], "author": "system"} | source_doc
            ).items()
        )
