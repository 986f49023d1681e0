"""Text and JSON expressions."""

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_remove,
    btrim,
    coalesce,
    concat,
    from_json,
    get,
    lit,
    md5,
    regexp_replace,
    size,
    split,
    when,
)

# The code points with the Unicode property White_Space.
_WHITE_SPACE_RANGES = (
    (0x09, 0x0D),
    (0x20, 0x20),
    (0x85, 0x85),
    (0xA0, 0xA0),
    (0x1680, 0x1680),
    (0x2000, 0x200A),
    (0x2028, 0x2029),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)
WHITE_SPACE = "".join(
    chr(code) for first, last in _WHITE_SPACE_RANGES for code in range(first, last + 1)
)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_JSON_SPACE = r"[ \t\r\n]*+"
_JSON_STRING = rf'"(?:[^"\\]++|\\.)*+"{_JSON_SPACE}'
_JSON_STRING_ARRAY = rf"\A{_JSON_SPACE}\[{_JSON_SPACE}(?:{_JSON_STRING}(?:,{_JSON_SPACE}{_JSON_STRING})*+)?\]{_JSON_SPACE}\z"


def null_to_empty(column: str) -> Column:
    """Replace nulls with empty strings, preserving the column name."""
    return coalesce(column, lit("")).alias(column)


def strip(text: Column) -> Column:
    """Trim leading and trailing Unicode whitespace from `text`."""
    return btrim(text, lit(WHITE_SPACE))


def split_non_empty(text: Column | str, separator: str) -> Column:
    """Split `text` on the regular expression `separator` and drop empty strings."""
    return array_remove(split(text, separator), "")


def words(text: Column | str) -> Column:
    """Split `text` into words on Unicode whitespace, keeping duplicates."""
    return split_non_empty(text, f"[{WHITE_SPACE}]+")


def sql_list(values: Iterable[str]) -> str:
    """Format string constants as a SQL `IN` list. Values are not escaped."""
    return "(" + ", ".join(f"'{value}'" for value in values) + ")"


def name_uuid(name: Column) -> Column:
    """Return a version 3 UUID for `name` that is deterministic across runs."""
    pattern = r"(.{8})(.{4}).(.{3}).(.{3})(.{12})"
    return regexp_replace(md5(name), pattern, "$1-$2-3$3-8$4-$5")


def parse_json_string_array(text: Column) -> Column:
    """Parse a JSON array of strings, returning an empty array for any other input."""
    parsed = when(
        text.rlike(_JSON_STRING_ARRAY), from_json(text, "array<string>", _STRICT_JSON)
    )
    return coalesce(parsed, array().cast("array<string>"))


def extract_json_number(text: Column, field: str) -> Column:
    """Extract a top-level numeric field from a well-formed JSON object, returning null for any other input."""
    # Spark's parser ignores content after the first value. Wrap the text in an array to force a full parse.
    wrapped = concat(lit("["), text, lit(",null]"))
    parsed = from_json(wrapped, f"array<struct<`{field}`:double>>", _STRICT_JSON)
    return when(size(parsed) == 2, get(parsed, 0)[field])
