"""Read and parse documents from JSON, text and CSV files.

Each format has a parser that converts a file's text into an array of candidate documents, or null
if the file cannot be parsed. Parsing runs in the same stage as the read, without a shuffle.
"""

import json
import re
from collections.abc import Iterable

import pyarrow as pa
from pyarrow.fs import FileSelector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_remove,
    arrow_udf,
    coalesce,
    col,
    concat,
    count_if,
    format_string,
    isnotnull,
    isnull,
    left,
    length,
    lit,
    lower,
    md5,
    posexplode_outer,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    substr,
    substring_index,
    transform,
    try_validate_utf8,
    when,
)

from martloom.functions.text import split_non_empty, sql_list, strip
from martloom.operators.screening import first_failed_rule
from martloom.sources.extract import STREAM_OPTIONS
from martloom.sources.schemas import DOCUMENT_SOURCES, STRINGS, TIME, to_struct_ddl
from martloom.storage.location import Location, open_file_system

DOCUMENT_COLUMNS = {
    "doc_id": "string",
    "title": "string",
    "content": "string",
    "source_type": "string",
    "tags": STRINGS,
    "author": "string",
}

# Defaults for optional fields omitted from a JSON or CSV document.
DOCUMENT_DEFAULTS = {"source_type": "manual", "tags": [], "author": "system"}

# ID, title, tag and author assigned to each paragraph of a text file.
PARAGRAPH_ID_FORMAT = "txt_%s_%03d"
PARAGRAPH_TITLE_FORMAT = "%s - 段落 %d"
PARAGRAPH_TAG = "导入数据"
PARAGRAPH_AUTHOR = "batch_import"

# Parsers return null for a malformed document, and for each field that is missing or has the wrong type.
DOCUMENT_RULES = {
    "malformed_document": "document IS NOT NULL",
    "invalid_doc_id": "document.doc_id IS NOT NULL",
    "invalid_title": "document.title IS NOT NULL",
    "invalid_content": "document.content <> ''",
    "invalid_source_type": f"document.source_type IN {sql_list(DOCUMENT_SOURCES)}",
    "invalid_tags": "document.tags IS NOT NULL",
    "invalid_author": "document.author IS NOT NULL",
}

# RFC 4180. All repetitions are possessive, so matching takes linear time and constant stack space.
_CSV_QUOTED = r'"(?:[^"]++|"")*+"'
_CSV_FIELD = rf'(?:{_CSV_QUOTED}|(?:[^",\r\n]++|\r(?!\n))*+)'
_CSV_FILE = rf"\A{','.join(DOCUMENT_COLUMNS)}(?:\r?\n(?:{_CSV_FIELD}(?:,|\r?\n))*+{_CSV_FIELD})?\z"
_CSV_RECORD = rf'((?:{_CSV_QUOTED}|[^"\r\n]++|\r(?!\n))++)'

# File names that Spark's file readers ignore.
_SKIPPED_NAME = re.compile(
    r"(?!_metadata|_common_metadata)(_[^=]*|\..*|.*\._COPYING_)", re.DOTALL
)

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
_ARROW_DOCUMENTS = pa.list_(
    pa.struct(
        {
            name: pa.list_(pa.string()) if name == "tags" else pa.string()
            for name in DOCUMENT_COLUMNS
        }
    )
)


def read_files(spark: SparkSession, path: str) -> DataFrame:
    """Read a file, or every file in a directory, as rows of (file_name, content, received_at).

    The content is null if it is not valid UTF-8.
    """
    files = spark.read.load(path, format="binaryFile", schema=_BINARY_FILE_SCHEMA)
    return _decode_files(
        files.union(_read_skipped_files(spark, Location(spark, path).uri))
    )


def stream_files(spark: SparkSession, directory: str) -> DataFrame:
    """Streaming version of `read_files`. Files prefixed with `.` or `_` are treated as incomplete and skipped."""
    return _decode_files(
        spark.readStream.load(
            directory, format="binaryFile", schema=_BINARY_FILE_SCHEMA, **STREAM_OPTIONS
        )
    )


def _decode_files(files: DataFrame) -> DataFrame:
    return files.select(
        substring_index("path", "/", -1).alias("file_name"),
        try_validate_utf8(col("content").cast("string")).alias("content"),
        col("modificationTime").cast(TIME).alias("received_at"),
    )


def _read_skipped_files(spark: SparkSession, uri: str) -> DataFrame:
    """Read the files that Spark's reader skips: empty files and those whose name starts with `.` or `_`."""
    fs, path = open_file_system(uri)
    path_info = fs.get_file_info(path)
    skipped_files = [
        {"path": entry.path, "modificationTime": entry.mtime, "length": entry.size}
        for entry in (
            [path_info] if path_info.is_file else fs.get_file_info(FileSelector(path))
        )
        if entry.is_file
        and (not entry.size or _SKIPPED_NAME.fullmatch(entry.base_name))
    ]
    if not skipped_files:
        return spark.createDataFrame([], _BINARY_FILE_SCHEMA).limit(0)

    @arrow_udf("binary")
    def read_contents(paths: pa.Array) -> pa.Array:
        executor_fs = open_file_system(uri)[0]
        contents = []
        for file_path in paths.to_pylist():
            with executor_fs.open_input_file(file_path) as stream:
                contents.append(stream.read())
        return pa.array(contents, pa.binary())

    return spark.createDataFrame(pa.Table.from_pylist(skipped_files)).withColumn(
        "content", read_contents("path")
    )


def _text_or_none(value: object) -> str | None:
    # A JSON escape can produce an unpaired surrogate, which UTF-8 cannot encode.
    return value.encode(errors="replace").decode() if isinstance(value, str) else None


def _parse_json_document(candidate: object) -> dict | None:
    if not isinstance(candidate, dict):
        return None
    fields = DOCUMENT_DEFAULTS | candidate
    tags = (
        [_text_or_none(tag) for tag in fields["tags"]]
        if isinstance(fields["tags"], list)
        else [None]
    )
    string_fields = {name: _text_or_none(fields.get(name)) for name in DOCUMENT_COLUMNS}
    return string_fields | {"tags": None if None in tags else tags}


def _reject_json_constant(name: str) -> None:
    raise ValueError(f"{name} is not JSON")


def _parse_json_file(content: str | None) -> list[dict | None] | None:
    try:
        value = json.loads(
            content or "", parse_int=float, parse_constant=_reject_json_constant
        )
    except (ValueError, RecursionError):
        return None
    return [
        _parse_json_document(candidate)
        for candidate in (value if isinstance(value, list) else [value])
    ]


def _parse_json_documents(content: Column) -> Column:
    """Parse JSON in a UDF: `from_json` coerces numbers to strings and cannot distinguish null from missing fields."""

    @arrow_udf(f"array<{to_struct_ddl(DOCUMENT_COLUMNS)}>")
    def parse_json_files(contents: pa.Array) -> pa.Array:
        return pa.array(
            [_parse_json_file(text) for text in contents.to_pylist()], _ARROW_DOCUMENTS
        )

    return parse_json_files(content)


def _parse_text_documents(content: Column) -> Column:
    stem = left("file_name", length("file_name") - len(".txt"))
    paragraphs = split(regexp_replace(content, r"\r\n?", "\n"), "\n\n")
    return transform(
        array_remove(transform(paragraphs, strip), ""),
        lambda paragraph, index: struct(
            format_string(PARAGRAPH_ID_FORMAT, stem, index).alias("doc_id"),
            format_string(PARAGRAPH_TITLE_FORMAT, stem, index + 1).alias("title"),
            paragraph.alias("content"),
            lit("txt").alias("source_type"),
            array(lit(PARAGRAPH_TAG)).alias("tags"),
            lit(PARAGRAPH_AUTHOR).alias("author"),
        ),
    )


def _unquote(field: Column) -> Column:
    inner = substr(field, lit(2), length(field) - 2)
    return when(field.startswith('"'), replace(inner, lit('""'), lit('"'))).otherwise(
        field
    )


def _split_csv_fields(record: Column) -> Column:
    return transform(
        regexp_extract_all(concat(record, lit(",")), lit(f"({_CSV_FIELD}),")), _unquote
    )


def _parse_csv_document(fields: Column) -> Column:
    row = {name: fields[position] for position, name in enumerate(DOCUMENT_COLUMNS)}

    def default_if_empty(name: str) -> Column:
        return (
            when(row[name] != "", row[name])
            .otherwise(DOCUMENT_DEFAULTS.get(name))
            .alias(name)
        )

    document = struct(
        default_if_empty("doc_id"),
        row["title"].alias("title"),
        row["content"].alias("content"),
        default_if_empty("source_type"),
        split_non_empty(row["tags"], r"\|").alias("tags"),
        default_if_empty("author"),
    )
    return when(size(fields) == len(DOCUMENT_COLUMNS), document)


def _parse_csv_documents(content: Column) -> Column:
    """Parse CSV with regular expressions, because Spark's CSV reader silently accepts malformed quoting."""
    records = F.filter(
        regexp_extract_all(content, lit(_CSV_RECORD)), lambda _, index: index > 0
    )
    return when(
        content.rlike(_CSV_FILE),
        transform(transform(records, _split_csv_fields), _parse_csv_document),
    )


PARSERS = {
    "json": _parse_json_documents,
    "txt": _parse_text_documents,
    "csv": _parse_csv_documents,
}


def file_format() -> Column:
    """Return the lowercase extension of `file_name`, or '' if it has none."""
    return lower(regexp_extract("file_name", r"\.([^.]*)\z", 1))


def parse_files(files: DataFrame, formats: Iterable[str] = tuple(PARSERS)) -> DataFrame:
    """Parse files into one row per candidate document. A file with none yields one row with a null `doc_index`.

    `status` applies to the whole file: 'ok', 'unreadable' or 'unsupported'. `reason` is the rejection
    reason for the file or document, or null if it is valid.
    """
    parse_exprs = {
        name: PARSERS[name](when(col("file_format") == name, col("content")))
        for name in formats
    }
    parsed = files.withColumn("file_format", file_format()).withColumn(
        "documents", coalesce(*parse_exprs.values())
    )
    status = (
        when(~col("file_format").isin(*parse_exprs), "unsupported")
        .when(isnull("documents"), "unreadable")
        .otherwise("ok")
    )
    metadata_columns = ["file_name", "file_md5", "file_format", "received_at", "status"]
    candidates = parsed.withColumns(
        {"status": status, "file_md5": md5("content")}
    ).select(
        *metadata_columns, posexplode_outer("documents").alias("doc_index", "document")
    )
    reason = when(col("status") != "ok", concat("status", lit("_file"))).when(
        isnotnull("doc_index"), first_failed_rule(DOCUMENT_RULES)
    )
    return candidates.select(
        *metadata_columns, "doc_index", "document.*", reason.alias("reason")
    )


def filter_valid_documents(candidates: DataFrame) -> DataFrame:
    """Filter the output of `parse_files` to documents that passed validation."""
    return candidates.filter("doc_index IS NOT NULL AND reason IS NULL")


def parse_files_by_format(files: DataFrame, name: str) -> DataFrame:
    """Apply `parse_files` to only the files of the given format."""
    return parse_files(files.filter(file_format() == name), [name])


def build_file_report(candidates: DataFrame) -> DataFrame:
    """Summarize `parse_files` output per file: its status and its total, valid and invalid document counts."""
    is_document = isnotnull("doc_index")
    return candidates.groupBy("file_name", "file_format", "status").agg(
        count_if(is_document).alias("total"),
        count_if(is_document & isnull("reason")).alias("success"),
        count_if(is_document & isnotnull("reason")).alias("failed"),
    )
