"""Preprocess raw documents into token files for language model training.

    spark-submit --conf spark.checkpoint.dir=<shared folder> corpus_pipeline.py <corpus folder> <token folder>

Each stage takes `(spark, docs, sf_dir)`, where `sf_dir` is the corpus folder, and processes the full output of the
previous stage. Every stage except the last preserves the document columns.
"""

import argparse
from contextlib import ExitStack

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, length

from martloom.llm.corpus import unique_column_name
from martloom.llm.decontamination import drop_contaminated
from martloom.llm.language import drop_unidentified, train_language_model
from martloom.llm.mixing import apply_mix, cyclic_weights, plan_mix
from martloom.llm.near_duplicates import drop_near_duplicates
from martloom.llm.queries import SOURCE_WEIGHTS, read_table, round_trip_token_files
from martloom.session import start_session
from martloom.storage.scratch import held, create_scratch_dir


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Train a language classifier on labelled documents. Drop texts that are null, ambiguous or have no letters."""
    return drop_unidentified(docs, train_language_model(docs))


def keep_one_of_each_group(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Deduplicate documents that share 80% of their five-word shingles, keeping the first of each group.

    Documents with no words are kept. Rows with a null id are dropped, and the rest are deduplicated by id.
    """
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that share a word 10-gram with a benchmark item. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Mix sources with cyclic weights 5, 2, 1 (null last). Emit one row per document per epoch that samples from it."""
    epoch_col = unique_column_name(docs, "epoch")
    mixed = apply_mix(
        docs, plan_mix(docs, cyclic_weights(SOURCE_WEIGHTS)), epoch_col
    ).drop(epoch_col)
    if "n_chars" not in docs.columns:
        return mixed
    return mixed.withColumn(
        "n_chars", length("text").cast(docs.schema["n_chars"].dataType)
    )


def write_tokens(
    spark: SparkSession, docs: DataFrame, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Write each row's token ids to `folder` or a scratch directory and read them back. Null text counts as empty."""
    return round_trip_token_files(docs, folder or create_scratch_dir(spark, "tokens"))


STAGES = [
    ("language_id", keep_known_languages),
    ("near_duplicates", keep_one_of_each_group),
    ("decontamination", drop_benchmark_leaks),
    ("source_mix", mix_sources),
    ("token_files", write_tokens),
]


def run_pipeline(
    spark: SparkSession, sf_dir: str, folder: str | None = None
) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, persisting each output as Parquet until the next stage finishes."""
    *cleaning_stages, (_, write_stage) = STAGES
    docs = read_table(spark, sf_dir)
    with ExitStack() as cleanup_stack:
        for name, stage in cleaning_stages:
            with cleanup_stack.pop_all():
                docs = cleanup_stack.enter_context(
                    held(stage(spark, docs, sf_dir), name)
                )
        return write_stage(spark, docs, sf_dir, folder)


def main() -> None:
    """Run the pipeline from the command line and print the document and token counts."""
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument(
        "corpus", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument("output", help="new folder for the token files")
    args = parser.parse_args()
    tokenized_docs = run_pipeline(
        start_session("corpus-pipeline"), args.corpus, args.output
    )
    tokenized_docs.agg(
        count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    ).show()


if __name__ == "__main__":
    main()
