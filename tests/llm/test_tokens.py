"""Tests that token IDs and counts match the reference tokenizer and that token files round-trip."""

import io
import os
import random
from itertools import accumulate, pairwise
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
import zstandard
from tokenizers import Tokenizer, pre_tokenizers

from martloom.llm.pretokens import CachingEncoder, HashTable, read_tokenizer
from martloom.llm.shards import CorruptShardError, ShardReader, ShardWriter
from martloom.llm.token_counts import count_tokens, build_token_count_cache
from martloom.llm.token_files import read_token_files, write_token_files
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    corpus,
    assign_random_ids,
    random_words,
    with_conflicting_columns,
)

BYTE_BPE = "byte_bpe_50k.json"
WORD_BPE = "word_bpe_49k.json"
FRAGMENTS = [
    *" " * 6,
    *"\n\t\r\x0b\x0c\x1c\x00\x85\xa0 ᠎    　​́.,;:!?'|<>-19éΣİ中\U0001f600",
    *("the", "The", "'s", "'ll", "word", "x" * 70, "<|endoftext|>", "<|startoftext|>"),
]


def make_fuzz_texts(count):
    rng = random.Random(count)
    return ["".join(rng.choices(FRAGMENTS, k=rng.randrange(25))) for _ in range(count)]


def encode_unsplit_texts(tokenizer_json, texts):
    encodings = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    return [encoding.ids for encoding in encodings]


def sample_rows():
    rows = assign_random_ids(
        [
            *EDGE_CASE_TEXTS,
            *make_fuzz_texts(300),
            " ".join(random_words(250_000, "long")),
        ]
    )
    return rows + rows[:20]


@pytest.mark.parametrize("name", [BYTE_BPE, WORD_BPE])
@pytest.mark.parametrize("capacity", [8, 1 << 16])
def test_caching_encoder_matches_reference_tokenizer(spark, name, capacity):
    tokenizer_json = read_tokenizer(spark, name)
    encoder = CachingEncoder(tokenizer_json, capacity)
    for texts in (
        EDGE_CASE_TEXTS,
        make_fuzz_texts(5000),
        make_fuzz_texts(3),
        make_fuzz_texts(4000),
        [None],
        ["a"],
        [],
    ):
        ids, offsets = encoder.encode(pa.array(["skipped", *texts], pa.string())[1:])
        assert [
            ids[start:stop].tolist() for start, stop in pairwise(offsets)
        ] == encode_unsplit_texts(tokenizer_json, texts)


def test_read_tokenizer_rejects_context_dependent_or_missing_tokenizer(spark, tmp_path):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], BYTE_BPE))
    tokenizer.pre_tokenizer = pre_tokenizers.ByteLevel(add_prefix_space=True)
    tokenizer.save(str(tmp_path / "prefixing.json"))
    with pytest.raises(ValueError, match="does not split"):
        read_tokenizer(spark, "prefixing.json", str(tmp_path))
    with pytest.raises(FileNotFoundError):
        read_tokenizer(spark, "missing.json", str(tmp_path))


def test_hash_table_handles_collisions():
    keys = np.arange(64, dtype=np.uint64) << 20
    table = HashTable(50)
    table.add(keys[:50], np.arange(1, 51))
    assert table.get(keys).tolist() == [*range(1, 51), *[0] * 14]


@pytest.mark.parametrize("own_table", [True, False])
def test_token_counts_are_independent_of_pretoken_cache(spark, own_table):
    tokenizer_json = read_tokenizer(spark, WORD_BPE)
    rows = [*sample_rows(), (None, "no id")]
    cache = (
        None
        if own_table
        else build_token_count_cache(corpus(spark, []), tokenizer_json)
    )
    actual = count_tokens(
        with_conflicting_columns(corpus(spark, rows)), tokenizer_json, cache
    ).collect()
    assert len(actual) == len(rows)
    assert [row.n_tokens for row in actual] == list(
        map(len, encode_unsplit_texts(tokenizer_json, [row.text for row in actual]))
    )


def test_token_files_round_trip_in_doc_id_order(spark, tmp_path):
    tokenizer_json = read_tokenizer(spark, BYTE_BPE)
    rows = sample_rows()
    output_dir = str(tmp_path / "token files")
    (Path(output_dir) / "shards").mkdir(parents=True)
    (Path(output_dir) / "shards" / "0000000-000000-lost.tmp").write_bytes(
        b"left by a lost executor"
    )
    docs_df = with_conflicting_columns(corpus(spark, [*rows, (None, "no id")]))
    manifest = (
        write_token_files(
            docs_df, output_dir, tokenizer_json, end_id=2, shard_bytes=4000
        )
        .orderBy("start")
        .collect()
    )

    doc_ids, texts = zip(*sorted(rows, key=lambda row: row[0]))
    sequences = [
        token_ids + [2] for token_ids in encode_unsplit_texts(tokenizer_json, texts)
    ]
    expected = list(
        zip(
            doc_ids,
            accumulate(map(len, sequences), initial=0),
            map(len, sequences),
            sequences,
        )
    )
    assert len(manifest) > 3
    assert read_token_files(spark, output_dir).orderBy("start").collect() == expected

    requested_ids_df = spark.createDataFrame(
        [(doc_ids[7],), (doc_ids[7],), (doc_ids[-1],), (10**9,)], "doc_id bigint"
    )
    expected_subset = [row for row in expected if row[0] in (doc_ids[7], doc_ids[-1])]
    assert (
        read_token_files(spark, output_dir, requested_ids_df).orderBy("start").collect()
        == expected_subset
    )

    compressed = b"".join(
        (Path(output_dir) / "shards" / row.shard).read_bytes() for row in manifest
    )
    decompressed = (
        zstandard.ZstdDecompressor()
        .stream_reader(compressed, read_across_frames=True)
        .read()
    )
    assert np.frombuffer(decompressed, "<u2").tolist() == [
        token for token_ids in sequences for token in token_ids
    ]

    with pytest.raises(FileExistsError):
        write_token_files(docs_df, output_dir, tokenizer_json, end_id=2)


def test_empty_corpus_produces_no_token_rows(spark, tmp_path):
    tokenizer_json = read_tokenizer(spark, BYTE_BPE)
    empty_df = corpus(spark, [])
    write_token_files(empty_df, str(tmp_path), tokenizer_json, end_id=2)
    assert (
        read_token_files(spark, str(tmp_path)).count()
        == count_tokens(empty_df, tokenizer_json).count()
        == 0
    )


def test_shard_reader_detects_corruption_only_in_requested_frames():
    stream = io.BytesIO()
    writer = ShardWriter(stream, id_bytes=4)
    for doc_id in range(3):
        writer.add(doc_id, np.array([70_000 + doc_id, 2]))
    writer.finish()
    # Simulate corruption by changing one token ID in the middle document.
    corrupted = stream.getvalue().replace(
        (70_001).to_bytes(4, "little"), (70_009).to_bytes(4, "little")
    )

    reader = ShardReader(io.BytesIO(corrupted))
    assert [ids.tolist() for ids in reader.read([2, 0])] == [[70_002, 2], [70_000, 2]]
    with pytest.raises(CorruptShardError, match="checksum"):
        list(reader.read([1]))
    for length in (3, len(corrupted) - 1):
        with pytest.raises(CorruptShardError):
            ShardReader(io.BytesIO(corrupted[:length]))
