"""Helpers for building small test corpora. All text is synthetic."""

import random
import re

import pyarrow as pa
from pyspark.sql.functions import lit

SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
    }
)

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\n\x0b\x0c\r ",
    "one",
    "ONE",
    " Two\twords\n",
    "École école İ K ß",
    "no break　wide \x00nul\x1f \U0001f600 中文文本",
    "12 345 !!! ...",
    "x" * 3000 + " " + "x" * 2999 + "y",
]

# Column names the operators use themselves, for testing collisions with input columns.
CONFLICTING_COLUMN_NAMES = (
    "count size key range start line site word words spans rank score cell node part hash window epoch target taken "
    "finding derived chosen portions repeats replaced N_TOKENS n_words n_removed kept a.b"
).split()


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def lower_ascii(text):
    return (text or "").encode().lower().decode()


def random_words(count, seed, vocabulary=5000):
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def corpus(spark, rows, num_partitions=3):
    """Create a DataFrame from tuples of `doc_id`, `text` and optionally `lang` and `source`."""
    table = pa.Table.from_pylist([dict(zip(SCHEMA.names, row)) for row in rows], SCHEMA)
    return spark.createDataFrame(table).repartition(num_partitions)


def assign_random_ids(texts, seed=0):
    """Pair each text with a unique random ID. IDs are unordered, non-contiguous and may be negative."""
    return list(
        zip(random.Random(seed).sample(range(-50, 20 * len(texts)), len(texts)), texts)
    )


def with_conflicting_columns(docs):
    return docs.withColumns({name: lit("theirs") for name in CONFLICTING_COLUMN_NAMES})


def collect_by_id(df):
    rows = df.toArrow().to_pylist()
    rows_by_id = {row["doc_id"]: row for row in rows}
    assert len(rows_by_id) == len(rows)
    return rows_by_id


def expand_spans(spans):
    """Return the positions covered by the spans, which must be sorted, non-overlapping and non-adjacent."""
    assert all(
        earlier["stop"] < later["start"] for earlier, later in zip(spans, spans[1:])
    )
    return [
        position for span in spans for position in range(span["start"], span["stop"])
    ]
