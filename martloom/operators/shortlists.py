"""Streaming top-k selection for a block of queries within one task."""

import numpy as np
import pyarrow as pa

from martloom.operators.scoring import NO_MATCH, round_half_up


class TopKBuffer:
    """Track the top `depth` items seen so far for each query, ranked by rounded score, then by item key.

    `entries` holds the retained items with their `score`, and `owners` holds the query index of each entry.
    """

    def __init__(self, depth: np.ndarray, item_key: str, decimals: int):
        self.depth = depth
        self.item_key = item_key
        self.decimals = decimals
        self.entries: pa.Table | None = None
        self.owners = np.empty(0, np.int64)
        self._last_scores = np.full(len(depth), NO_MATCH)

    def offer(self, items: pa.Table, scores: np.ndarray) -> None:
        """Merge a batch of `items` into the buffer, given its queries x items score matrix."""
        query_idx, item_idx = self._contenders(scores)
        entries = items.take(item_idx).append_column(
            "score", [round_half_up(scores[query_idx, item_idx], self.decimals)]
        )
        if self.entries is not None:
            query_idx = np.concatenate([self.owners, query_idx])
            entries = pa.concat_tables([self.entries, entries])

        rounded_scores = entries["score"].to_numpy()
        order = np.lexsort(
            (entries[self.item_key].to_numpy(), -rounded_scores, query_idx)
        )
        query_idx = query_idx[order]
        ranks = np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) + 1
        is_top_k = ranks <= self.depth[query_idx]
        is_kth = ranks == self.depth[query_idx]
        self.owners, self.entries = query_idx[is_top_k], entries.take(order[is_top_k])
        self._last_scores[query_idx[is_kth]] = rounded_scores[order[is_kth]]

    def _contenders(self, scores: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the (query, item) indices of scores that may enter the top-k, including all ties after rounding."""
        max_depth = self.depth.max()
        tolerance = 10.0**-self.decimals
        is_candidate = scores > (self._last_scores - tolerance)[:, None]
        rows_to_prune = np.flatnonzero(
            np.count_nonzero(is_candidate, axis=1) > 2 * max_depth
        )
        if len(rows_to_prune):
            row_scores = scores[rows_to_prune]
            is_candidate[rows_to_prune] = (
                row_scores
                >= np.partition(row_scores, -max_depth, axis=1)[:, [-max_depth]]
                - tolerance
            )
        return np.nonzero(is_candidate)
