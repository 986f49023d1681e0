"""The ready-made queries and the pipeline, on a sample corpus and on an empty one."""

import os
import zlib
from collections import Counter
from itertools import accumulate

import duckdb
import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.readwriter import DataFrameWriter
from tokenizers import Tokenizer

import corpus_pipeline
from martloom.llm import queries, queries_sql
from martloom.llm.token_files import read_token_files
from martloom.storage.scratch import save
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    corpus,
    with_conflicting_columns,
    split_words,
)
from tests.support import assert_same_rows

TABLES = ("documents", "benchmark", "embeddings")
REFERENCE_SQL = {
    queries.near_duplicates: queries_sql.NEAR_DUPLICATE_GROUPS,
    queries.boilerplate_lines: queries_sql.WITHOUT_BOILERPLATE,
    queries.exact_neighbours: queries_sql.HIGHEST_INNER_PRODUCTS,
    queries.repeated_passages: queries_sql.WITHOUT_DUPLICATE_SPANS,
    queries.benchmark_overlap: queries_sql.BENCHMARK_HITS,
}


@pytest.fixture(scope="module")
def folder(samples):
    return str(samples / "sf0.01")


@pytest.fixture(scope="module")
def documents(folder):
    return pq.read_table(f"{folder}/documents.parquet").sort_by("doc_id").to_pylist()


def encode_texts(name, texts):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    return [
        encoding.ids
        for encoding in tokenizer.encode_batch(list(texts), add_special_tokens=False)
    ]


def expected_token_index(rows):
    ids = [
        own + [2]
        for own in encode_texts(
            queries.TRAINING_TOKENIZER, (row["text"] for row in rows)
        )
    ]
    checksums = (zlib.crc32(np.array(own, "<u4")) for own in ids)
    return list(
        zip(
            (row["doc_id"] for row in rows),
            accumulate(map(len, ids), initial=0),
            map(len, ids),
            checksums,
        )
    )


@pytest.mark.parametrize("query", REFERENCE_SQL, ids=lambda query: query.__name__)
def test_query_equals_its_sql(spark, folder, query):
    connection = duckdb.connect()
    for table in TABLES:
        connection.read_parquet(f"{folder}/{table}.parquet").create_view(table)
    assert_same_rows(
        query(spark, folder), connection.sql(REFERENCE_SQL[query]).to_arrow_table()
    )


@pytest.mark.parametrize(
    "query",
    [
        queries.source_mix,
        queries.boilerplate_lines,
        queries.pseudonyms,
        queries.benchmark_overlap,
    ],
    ids=lambda query: query.__name__,
)
def test_query_answers_every_document_without_python_on_the_executors(
    spark, monkeypatch, folder, documents, query
):
    frames, write = [], DataFrameWriter.parquet

    def recording(writer, path):
        frames.append(writer._df)
        write(writer, path)

    monkeypatch.setattr(DataFrameWriter, "parquet", recording)
    frames.append(query(spark, folder))
    assert sorted(collect_by_id(frames[-1])) == [row["doc_id"] for row in documents]
    for frame in frames:
        plan = frame._jdf.queryExecution().executedPlan().toString()
        assert not any(
            node in plan
            for node in (
                "Python",
                "Arrow",
                "Pandas",
                "ExistingRDD",
                "NestedLoop",
                "Cartesian",
            )
        )


def test_held_out_languages_are_recognised(spark, folder, documents):
    found = collect_by_id(queries.language_id(spark, folder))
    held_out = [
        row for row in documents if zlib.crc32(str(row["doc_id"]).encode()) % 4 == 2
    ]
    assert {doc_id for doc_id, row in found.items() if row["held_out"]} == {
        row["doc_id"] for row in held_out
    }
    assert (
        np.mean([found[row["doc_id"]]["lang_pred"] == row["lang"] for row in held_out])
        >= 0.97
    )


def test_token_queries_equal_the_tokenizers(spark, folder, documents):
    assert queries.token_files(spark, folder).orderBy(
        "doc_id"
    ).collect() == expected_token_index(documents)
    counts = map(
        len,
        encode_texts(queries.COUNTING_TOKENIZER, (row["text"] for row in documents)),
    )
    expected = [
        (row["doc_id"], len(row["text"].encode()), n, n > 2048)
        for row, n in zip(documents, counts)
    ]
    assert queries.token_counts(spark, folder).orderBy("doc_id").collect() == expected


def test_each_stage_of_the_pipeline_takes_effect(spark, folder, documents, tmp_path):
    prose = [row for row in documents if 300 < len(set(split_words(row["text"])))][:2]
    clean, host = (" ".join(reversed(split_words(row["text"]))) for row in prose)
    item = pq.read_table(f"{folder}/benchmark.parquet")["text"][0].as_py()
    planted = {
        -1: "12 345",
        -2: None,
        -5: clean,
        -4: clean,
        -3: clean + " and more",
        -6: f"{host} {item}",
    }
    rows = [
        (row["doc_id"], row["text"], row["lang"], row["source"])
        for row in documents[:300]
    ]
    rows += [
        *planted.items(),
        *enumerate(EDGE_CASE_TEXTS, 10**6),
        rows[0],
        (None, clean),
    ]

    docs = first = with_conflicting_columns(corpus(spark, rows))
    survivors = []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        unmixed, docs = docs, save(stage(spark, docs, folder), str(tmp_path / name))
        assert docs.dtypes == first.dtypes
        survivors.append({row.doc_id for row in docs.where("doc_id < 0").collect()})
    assert survivors[:3] == [{-3, -4, -5, -6}, {-5, -6}, {-5}]

    mixed = docs.collect()
    total = sum(len(split_words(row.text)) for row in unmixed.collect())
    assert sum(len(split_words(row.text)) for row in mixed) == pytest.approx(
        total, abs=11
    )
    assert max(Counter(row.doc_id for row in mixed).values()) in (2, 3)

    listed = corpus_pipeline.write_tokens(spark, docs, folder).collect()
    assert sorted((row[0], *row[2:]) for row in listed) == sorted(
        (row[0], *row[2:]) for row in expected_token_index(mixed)
    )


@pytest.mark.parametrize("count", [0, 150])
def test_the_pipeline_runs_from_a_corpus_folder_to_a_token_folder(
    spark, folder, tmp_path, count
):
    for table in TABLES:
        pq.write_table(
            pq.read_table(f"{folder}/{table}.parquet")[:count],
            tmp_path / f"{table}.parquet",
        )
    listed = (
        corpus_pipeline.run_pipeline(spark, str(tmp_path), str(tmp_path / "tokens"))
        .orderBy("start")
        .collect()
    )
    stored = (
        read_token_files(spark, str(tmp_path / "tokens")).orderBy("start").collect()
    )
    assert [row[:3] for row in listed] == [row[:3] for row in stored]
    assert count / 2 <= len(stored) <= 3 * count
