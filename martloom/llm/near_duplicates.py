"""Near-duplicate detection using an inverted-index join on the coordinates of MinHash signatures.

1. Documents with identical shingle sets are represented by the one with the smallest id.
2. Each representative is indexed under every coordinate-value pair of its signature. Two signatures that collide in
   enough coordinates must collide a few times within their prefixes (their shortest posting lists). Only those
   lists are merged. The long lists caused by common phrases are skipped.
3. Collisions are counted across all coordinates for each candidate pair. Pairs that reach the match threshold are
   verified on their full shingle sets, and the resulting edges are grouped into connected components.

A posting list is never expanded into all its pairs. Documents with largely overlapping prefixes form a group and are
first compared only with the group's centre. Those that match it form one cell, which needs no further internal
comparison; the others form a second cell. The posting lists then index cells instead of documents. Each document probes
the cells it collides with as a "guest" and is compared with their members, the "hosts", in tiles of bounded size. The
cost is therefore linear in the number of near duplicates, and no pair that could merge two components is skipped.
"""

from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    expr,
    greatest,
    lit,
    max_by,
    mode,
    row_number,
    size,
    struct,
    when,
)

from martloom.llm.components import find_connected_components
from martloom.llm.corpus import Materializer, deduplicate_by_key, workspace
from martloom.llm.minhash import MinHashConfig
from martloom.llm.texts import chunk_by_bytes, lengths_to_offsets
from martloom.operators.combining import aggregate_for_skew_join
from martloom.storage.scratch import broadcast_if_small, materialize

# Prefixes are sized so that a true match collides at least this many times in them, which random pairs rarely do.
PREFIX_COLLISIONS = 4

# Each side of a tile holds about TILE_SHINGLES shingles. A document counts as at least 1 / TILE_DOCUMENTS of that.
TILE_SHINGLES = 1 << 18
TILE_DOCUMENTS = 512

SKETCH_SCHEMA = "doc_id bigint, n_shingles bigint, fingerprint binary, signature array<bigint>, marks binary"


def near_duplicate_groups(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Cluster near duplicates and return `doc_id`, `n_shingles`, `component_id` and `kept` for each document.

    `component_id` is the smallest id in the document's connected component, and only that document is `kept`.
    A document with null text or no words forms its own component. Rows with a null id are dropped, and the rest are
    deduplicated by id.
    """
    texts = deduplicate_by_key(docs).select(col("doc_id").cast("bigint"), "text")
    with workspace(docs.sparkSession) as keep:
        sketches = keep(
            texts.mapInArrow(partial(_compute_sketches, similarity), SKETCH_SCHEMA),
            "sketches",
        )
        sketches = _with_representatives(sketches, keep)
        representatives = sketches.where("doc_id = representative AND n_shingles > 0")
        grouped = _with_centres(
            keep(_build_prefixes(representatives, similarity), "prefixes")
        )

        centre_assignments = grouped.where("members > 1").withColumns(
            {
                "cell": col("centre"),
                "is_host": expr("doc_id = centre"),
                "node": col("doc_id"),
            }
        )
        cells = keep(
            _with_cells(grouped, _links(centre_assignments, texts, similarity, keep)),
            "cells",
        )
        roots = find_connected_components(
            _links(
                _assign_comparison_cells(cells, similarity, keep),
                texts,
                similarity,
                keep,
            ),
            keep,
        )

        doc_roots = cells.join(roots, "node", "left").selectExpr(
            "doc_id", "coalesce(root, node) AS root"
        )
        component_ids = aggregate_for_skew_join(
            doc_roots, "root", F.min("doc_id").alias("component_id")
        )
        components = doc_roots.join(component_ids, "root").selectExpr(
            "doc_id AS representative", "component_id"
        )
        groups = sketches.join(components, "representative", "left").selectExpr(
            "doc_id",
            "n_shingles",
            "coalesce(component_id, representative) AS component_id",
        )
        return materialize(groups, "near-duplicates").withColumn(
            "kept", expr("doc_id = component_id")
        )


def drop_near_duplicates(
    docs: DataFrame, similarity: MinHashConfig = MinHashConfig()
) -> DataFrame:
    """Return the documents that `near_duplicate_groups` marks as `kept`, with all their columns."""
    duplicate_ids = (
        near_duplicate_groups(docs, similarity).where("NOT kept").select("doc_id")
    )
    return deduplicate_by_key(docs).join(
        broadcast_if_small(duplicate_ids), "doc_id", "left_anti"
    )


def _compute_sketches(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Compute each document's MinHash sketch.

    `marks` stores the low byte of each coordinate, so it is cheap to shuffle and matches wherever the signatures do.
    """
    for batch in batches:
        for chunk in chunk_by_bytes(batch["text"]):
            shingle_sets = list(similarity.shingle_sets(batch["text"][chunk]))
            signatures = similarity.signatures(shingle_sets)
            yield pa.record_batch(
                {
                    "doc_id": batch["doc_id"][chunk],
                    "n_shingles": [len(shingles) for shingles in shingle_sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in shingle_sets
                    ],
                    "signature": list(signatures.view(np.int64)),
                    "marks": [
                        low_bytes.tobytes() for low_bytes in signatures.astype(np.uint8)
                    ],
                }
            )


def _with_representatives(sketches: DataFrame, keep: Materializer) -> DataFrame:
    grouped = sketches.where("n_shingles > 0").groupBy("fingerprint")
    duplicates = grouped.agg(
        F.min("doc_id").alias("first_copy"), count("*").alias("copies")
    ).where("copies > 1")
    duplicates = broadcast_if_small(keep(duplicates.drop("copies"), "copies"))
    return sketches.join(duplicates, "fingerprint", "left").withColumn(
        "representative", coalesce("first_copy", "doc_id")
    )


def _min_collisions(similarity: MinHashConfig) -> int:
    return min(PREFIX_COLLISIONS, similarity.min_matches)


def _build_prefixes(sketches: DataFrame, similarity: MinHashConfig) -> DataFrame:
    """Return the candidate documents, each with its `prefix` of shared posting lists and its `group`.

    Singleton lists come first in every prefix and need not be stored. A group's id is that of the document heading
    the most lists in its members' prefixes. The grouping affects performance only, never the result.
    """
    min_collisions = _min_collisions(similarity)
    postings = sketches.select("doc_id", explode("signature").alias("list"))
    stats = aggregate_for_skew_join(
        postings, "list", count("*").alias("length"), F.min("doc_id").alias("head")
    )
    longest_first = Window.partitionBy("doc_id").orderBy(desc("length"), "list")
    ranked = postings.join(stats.where("length > 1"), "list").withColumn(
        "rank", row_number().over(longest_first)
    )
    prefixes = (
        ranked.where(col("rank") > similarity.min_matches - min_collisions)
        .groupBy("doc_id")
        .agg(
            collect_list("list").alias("prefix"),
            collect_list("head").alias("heads"),
            mode("head", deterministic=True).alias("head"),
            F.sum("length").alias("typicality"),
        )
        .where(size("prefix") >= min_collisions)
    )
    collides_with_head = (
        size(F.filter("heads", lambda head: head == col("head"))) >= min_collisions
    )
    group = when(collides_with_head, col("head")).otherwise(col("doc_id"))
    prefixes = prefixes.select("doc_id", "prefix", "typicality", group.alias("group"))
    return prefixes.join(sketches.select("doc_id", "n_shingles", "marks"), "doc_id")


def _with_centres(prefixes: DataFrame) -> DataFrame:
    """Add each group's size and `centre`, the member whose rarest signature values are the most widely shared."""
    centre = max_by("doc_id", struct("typicality", "doc_id")).alias("centre")
    return prefixes.join(
        aggregate_for_skew_join(prefixes, "group", centre, count("*").alias("members")),
        "group",
    )


def _with_cells(grouped: DataFrame, centre_edges: DataFrame) -> DataFrame:
    """Add `cell`, which sorts by group size, and `node`: the centre's id if linked to it, otherwise `doc_id`."""
    centre_matches = centre_edges.select(col("one").alias("doc_id"), "other")
    is_linked = expr("other IS NOT NULL OR doc_id = centre")
    return grouped.join(centre_matches, "doc_id", "left").select(
        "doc_id",
        "n_shingles",
        "marks",
        "prefix",
        struct("members", "centre", is_linked.alias("linked")).alias("cell"),
        when(is_linked, col("centre")).otherwise(col("doc_id")).alias("node"),
    )


def _assign_comparison_cells(
    cells: DataFrame, similarity: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Assign each document to its own cell as a host, and to the larger cells its prefix collides with as a guest."""
    postings = cells.select(
        "doc_id", col("cell").alias("own"), explode("prefix").alias("list")
    )
    inverted_index = postings.select("list", col("own").alias("cell")).distinct()
    collisions = postings.join(inverted_index, "list").where(
        "own < cell OR (own = cell AND NOT own.linked)"
    )
    candidates = (
        collisions.groupBy("doc_id", "cell")
        .count()
        .where(col("count") >= _min_collisions(similarity))
    )
    hosts = cells.drop("prefix")
    guests = keep(candidates.drop("count").join(hosts.drop("cell"), "doc_id"), "guests")
    return hosts.withColumn("is_host", lit(True)).unionByName(
        guests.withColumn("is_host", lit(False))
    )


def _links(
    seats: DataFrame, texts: DataFrame, similarity: MinHashConfig, keep: Materializer
) -> DataFrame:
    """Return edges (`one`, `other`) that connect the nodes of all near-duplicate guest-host pairs in each cell."""
    is_host = col("is_host")
    tile_fraction = greatest(col("n_shingles") / TILE_SHINGLES, lit(1 / TILE_DOCUMENTS))
    partition_counts = aggregate_for_skew_join(
        seats,
        "cell",
        ceil(F.sum(when(is_host, tile_fraction))).alias("host_parts"),
        ceil(F.sum(when(~is_host, tile_fraction))).alias("guest_parts"),
    )
    seats = seats.join(partition_counts.where("guest_parts > 0"), "cell").selectExpr(
        "doc_id",
        "node",
        "marks",
        "is_host",
        "string(cell) AS cell",
        "pmod(xxhash64(doc_id), if(is_host, host_parts, guest_parts)) AS part",
        "if(is_host, guest_parts, host_parts) AS facing_parts",
    )
    assigned_texts = texts.join(broadcast_if_small(keep(seats, "seats")), "doc_id")
    tiles = assigned_texts.withColumn(
        "facing", expr("explode(sequence(0, facing_parts - 1))")
    ).selectExpr(
        "concat_ws(' ', cell, if(is_host, part, facing), if(is_host, facing, part)) AS tile",
        "is_host",
        "node",
        "marks",
        "text",
    )
    tiles = tiles.repartition("tile").sortWithinPartitions(
        "tile", desc("is_host"), "node", "marks"
    )
    return keep(
        tiles.mapInArrow(partial(_link_tiles, similarity), "one bigint, other bigint"),
        "links",
    )


def _link_tiles(
    similarity: MinHashConfig, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for batch in batches:
            columns = (
                batch[name].to_pylist() for name in ("tile", "is_host", "node", "marks")
            )
            yield from zip(*columns, similarity.shingle_sets(batch["text"]))

    min_matches, edges = similarity.min_matches, []
    for _, tile_rows in groupby(iter_rows(), itemgetter(0)):
        _, is_host, nodes, marks, sets = zip(*tile_rows)
        if any(is_host) and not all(is_host):
            marks = np.frombuffer(b"".join(marks), np.uint8).reshape(len(nodes), -1)
            edges += _find_spanning_edges(
                sum(is_host),
                np.array(nodes),
                marks,
                sets,
                min_matches,
                similarity.percent,
            )
        if len(edges) >= TILE_DOCUMENTS:
            yield pa.RecordBatch.from_pylist(edges)
            edges = []
    if edges:
        yield pa.RecordBatch.from_pylist(edges)


def _find_spanning_edges(
    n_hosts: int,
    nodes: np.ndarray,
    marks: np.ndarray,
    sets: tuple[np.ndarray, ...],
    min_matches: int,
    percent: int,
) -> Iterator[dict[str, int]]:
    """Compare each guest with the first `n_hosts` documents, yielding only edges that merge separate components."""
    sizes = np.array([len(shingles) for shingles in sets])
    offsets = lengths_to_offsets(sizes)
    codes, unique_shingles = pd.factorize(np.concatenate(sets))
    labels = nodes.copy()
    for guest in range(n_hosts, len(nodes)):
        eligible = ((marks[:n_hosts] == marks[guest]).sum(axis=1) >= min_matches) & (
            labels[:n_hosts] != labels[guest]
        )
        if not eligible.any():
            continue
        in_guest = np.zeros(len(unique_shingles), bool)
        in_guest[codes[offsets[guest] : offsets[guest + 1]]] = True
        overlap = np.add.reduceat(
            in_guest[codes[: offsets[n_hosts]]], offsets[:n_hosts], dtype=np.int64
        )
        matches = np.flatnonzero(
            eligible
            & (100 * overlap >= percent * (sizes[:n_hosts] + sizes[guest] - overlap))
        )
        for host in matches[np.unique(labels[matches], return_index=True)[1]]:
            labels[labels == labels[host]] = labels[guest]
            yield {"one": int(nodes[guest]), "other": int(nodes[host])}
