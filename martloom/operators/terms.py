"""Multi-pattern substring search in text columns. Matching is case-insensitive for ASCII letters only."""

from collections.abc import Iterator
from itertools import chain

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf, struct

TEXTS_PER_BATCH = 256


class TermFinder:
    """Aho-Corasick matcher for distinct, non-empty `terms`. Scans each text once, regardless of the term count."""

    def __init__(self, terms: pa.Array):
        normalized_terms = pa.table({"folded": pc.ascii_lower(terms), "term": terms})
        case_variants = normalized_terms.group_by(
            "folded", use_threads=False
        ).aggregate([("term", "list")])
        self._spellings = case_variants["term_list"].combine_chunks()
        self._lengths = pc.utf8_length(case_variants["folded"]).to_numpy()
        self._automaton = ahocorasick.Automaton(ahocorasick.STORE_INTS)
        for term_id, term in enumerate(case_variants["folded"].to_pylist()):
            self._automaton.add_word(term, term_id)
        self._automaton.make_automaton()

    def find(self, *columns: pa.Array | pa.ChunkedArray) -> pa.ListArray:
        """Return, for each row, the terms found in any of the text columns. The texts must be non-null."""
        num_terms = len(self._lengths)
        num_rows = len(columns[0])
        encoded_pairs = [
            start * num_terms + self._pairs(texts[start : start + TEXTS_PER_BATCH])
            for texts in (columns if num_terms else ())
            for start in range(0, num_rows, TEXTS_PER_BATCH)
        ]
        row_ids, term_ids = np.divmod(
            np.unique(np.concatenate([np.empty(0, np.int64), *encoded_pairs])),
            num_terms,
        )
        matched_terms = self._spellings.take(term_ids)
        offsets = np.searchsorted(
            row_ids[matched_terms.value_parent_indices().to_numpy()],
            np.arange(num_rows + 1),
        )
        return pa.ListArray.from_arrays(
            offsets.astype(np.int32), matched_terms.flatten()
        )

    def _pairs(self, texts: pa.Array | pa.ChunkedArray) -> np.ndarray:
        """Search the concatenated texts and return distinct matches encoded as `row_id * num_terms + term_id`."""
        text_ends = np.cumsum(pc.utf8_length(texts).to_numpy())
        matches = self._automaton.iter("".join(pc.ascii_lower(texts).to_pylist()))
        match_ends, term_ids = (
            np.fromiter(chain.from_iterable(matches), np.int64).reshape(-1, 2).T
        )
        row_ids = np.searchsorted(text_ends, match_ends, "right")
        is_in_one_text = (
            np.searchsorted(
                text_ends, match_ends - self._lengths[term_ids] + 1, "right"
            )
            == row_ids
        )
        return np.unique((row_ids * len(self._lengths) + term_ids)[is_in_one_text])


def find_matching_terms(
    spark: SparkSession, terms: pa.Array, *text_columns: str
) -> Column:
    """Return an array column of the `terms` that occur in each row's `text_columns`. The terms are broadcast."""
    terms_broadcast = spark.sparkContext.broadcast(terms)

    @arrow_udf("array<string>")
    def find_terms(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        finder = TermFinder(terms_broadcast.value)
        for texts in batches:
            yield finder.find(*texts.flatten())

    return find_terms(struct(*text_columns))
