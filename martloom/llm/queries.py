"""Predefined corpus queries: each takes `(spark, source_dir)` and applies one operator to a whole table.

The source directory contains `documents.parquet` (doc_id, text, lang, source), `benchmark.parquet` (item_id, text) and
`embeddings.parquet` (vec_id, embedding).
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    coalesce,
    col,
    crc32,
    floor,
    lit,
    octet_length,
    regexp_replace,
    sha2,
    size,
    sort_array,
    transform,
    trim,
    when,
)

from martloom.llm.boilerplate import remove_boilerplate
from martloom.llm.decontamination import find_contamination
from martloom.llm.language import identify_languages, train_language_model
from martloom.llm.minhash import MinHashConfig
from martloom.llm.mixing import cyclic_weights, plan_mix
from martloom.llm.near_duplicates import near_duplicate_groups
from martloom.llm.nearest import find_nearest_neighbours
from martloom.llm.pretokens import read_tokenizer
from martloom.llm.pseudonyms import pseudonymise
from martloom.llm.repeats import remove_duplicate_spans
from martloom.llm.token_counts import count_tokens
from martloom.llm.token_files import read_token_files, write_token_files
from martloom.storage.scratch import create_scratch_dir

SOURCE_WEIGHTS = (5, 2, 1)

TRAINING_TOKENIZER = "byte_bpe_50k.json"
END_ID = 2
COUNTING_TOKENIZER = "word_bpe_49k.json"
CONTEXT_TOKENS = 2048

# Spark config property for the pseudonymisation key. The default key is public, so use it only for testing.
PSEUDONYM_SETTING = "spark.martloom.pseudonym.secret"
TRIAL_KEY = "trial"


def read_table(
    spark: SparkSession, source_dir: str, table: str = "documents"
) -> DataFrame:
    """Read a Parquet table from the corpus directory."""
    return spark.read.parquet(f"{source_dir}/{table}.parquet")


def near_duplicates(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group documents with at least 80% Jaccard similarity on two-word shingles, and keep the first of each group."""
    return near_duplicate_groups(
        read_table(spark, source_dir), MinHashConfig(shingle_words=2)
    )


def source_mix(spark: SparkSession, source_dir: str) -> DataFrame:
    """Plan how many words to sample per document, with source weights cycling 5, 2, 1 and at most three epochs."""
    return plan_mix(read_table(spark, source_dir), cyclic_weights(SOURCE_WEIGHTS))


def boilerplate_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove from each document the lines that appear in five or more sources."""
    cleaned = remove_boilerplate(read_table(spark, source_dir), "source")
    return cleaned.select("doc_id", "n_lines", "n_removed", "text")


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """Predict every document's language, excluding the 25% of documents marked `held_out` from training."""
    held_out = crc32(col("doc_id").cast("string")) % 4 == 2
    docs = read_table(spark, source_dir).withColumn("held_out", held_out)
    predictions = identify_languages(
        docs, train_language_model(docs.filter("NOT held_out"))
    )
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )


def pseudonyms(spark: SparkSession, source_dir: str) -> DataFrame:
    """Pseudonymise the PII in each document and count the replaced values."""
    masked = pseudonymise(
        read_table(spark, source_dir), spark.conf.get(PSEUDONYM_SETTING, TRIAL_KEY)
    )
    return masked.select(
        "doc_id", size("replaced").cast("bigint").alias("n_replaced"), "text"
    )


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the documents as token files, read them back, and return each document's offset, length and checksum."""
    return round_trip_token_files(
        read_table(spark, source_dir), create_scratch_dir(spark, "tokens")
    )


def round_trip_token_files(docs: DataFrame, output_dir: str) -> DataFrame:
    """Write `docs` as token files to `output_dir`, then read back `doc_id`, `start`, `n_tokens` and `ids_crc32`."""
    write_token_files(
        docs, output_dir, read_tokenizer(docs.sparkSession, TRAINING_TOKENIZER), END_ID
    )
    stored = read_token_files(docs.sparkSession, output_dir, packed=True)
    return stored.select("doc_id", "start", "n_tokens", crc32("ids").alias("ids_crc32"))


def exact_neighbours(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find the top 20 other vectors by inner product for every 20th ID, quantizing components as floor(64 * x)."""
    embeddings = read_table(spark, source_dir, "embeddings")
    quantized = transform(
        "embedding",
        lambda x: when(F.abs(x) < float("inf"), floor(64 * x.cast("double"))),
    )
    vectors = embeddings.select("vec_id", quantized.alias("embedding"))
    return find_nearest_neighbours(vectors.filter("vec_id % 20 = 0"), vectors, k=20)


def repeated_passages(spark: SparkSession, source_dir: str) -> DataFrame:
    """Remove 20-word spans seen earlier, and return each document's word counts and a digest of its remaining text."""
    cleaned = remove_duplicate_spans(read_table(spark, source_dir))
    single_spaced = trim(regexp_replace("text", r"[\t-\r]\s*| \s+", " "))
    digest = sha2(coalesce(single_spaced, lit("")), 256)
    return cleaned.select("doc_id", "n_words", "n_removed", digest.alias("kept_sha256"))


def token_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return each document's byte and token counts, and whether it exceeds a 2,048-token context window."""
    counts = count_tokens(
        read_table(spark, source_dir), read_tokenizer(spark, COUNTING_TOKENIZER)
    )
    n_bytes = coalesce(octet_length("text"), lit(0)).cast("bigint").alias("n_bytes")
    return counts.select(
        "doc_id",
        n_bytes,
        "n_tokens",
        (col("n_tokens") > CONTEXT_TOKENS).alias("over_limit"),
    )


def benchmark_overlap(spark: SparkSession, source_dir: str) -> DataFrame:
    """Count each document's words covered by benchmark 10-grams, and compute a digest of the matching item IDs."""
    contamination = find_contamination(
        read_table(spark, source_dir), read_table(spark, source_dir, "benchmark")
    )
    sorted_item_ids = sort_array(col("item_ids").cast("array<string>"))
    return contamination.select(
        "doc_id",
        "n_words",
        "n_hit",
        size("item_ids").cast("bigint").alias("n_items"),
        sha2(array_join(sorted_item_ids, ","), 256).alias("items_sha256"),
        "contaminated",
    )
