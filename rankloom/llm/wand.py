"""Threshold retrieval from a block-max index (Ding and Suel, 2011; Dimopoulos, Nepomnyachiy and Suel, 2013)."""

from __future__ import annotations

from bisect import bisect_left
from collections.abc import Iterator
from itertools import accumulate

import numpy as np

from rankloom.llm.words import (
    SortedHashIndex,
    distinct,
    sizes_to_offsets,
    expand_ranges,
)

# Scores are summed in varying order, so threshold comparisons allow for floating-point error.
_ROUNDING_TOLERANCE = 1e-9
_POOLED_SHARE = 0.2


class BlockMaxIndex:
    """Inverted index of ``(item, impact)`` postings that stores each term's maximum impact per block of items.

    A query is a set of terms, and an item's score is the sum of their impacts. ``search`` returns every item
    that reaches the threshold. It first sums block maxima for a whole batch of queries, then runs WAND on the
    few blocks whose upper bound is high enough. To avoid scanning long stop-word posting lists in the first step,
    each item's most frequent terms are pooled and assumed to match, up to a fifth of the threshold.
    """

    def __init__(
        self,
        item: np.ndarray,
        term: np.ndarray,
        impact: np.ndarray,
        threshold: float,
        block_size: int,
    ):
        """Build the index from parallel posting arrays. Items are zero-based, and terms are unsigned 64-bit hashes."""
        vocabulary, term, doc_freqs = np.unique(
            term, return_inverse=True, return_counts=True
        )
        self.terms = SortedHashIndex(vocabulary)
        self._threshold = threshold - _ROUNDING_TOLERANCE
        self._n_blocks = int(item.max()) // block_size + 1

        freq_order = np.lexsort((-doc_freqs[term], item))
        item = item[freq_order]
        term = term[freq_order]
        impact = impact[freq_order]
        cum_impact = np.cumsum(impact)
        cum_impact -= (cum_impact - impact)[np.searchsorted(item, item)]
        is_pooled = (cum_impact <= _POOLED_SHARE * threshold) & (doc_freqs[term] > 1)
        self._pooled_max = np.zeros(self._n_blocks)
        np.maximum.at(
            self._pooled_max, item[is_pooled] // block_size, cum_impact[is_pooled]
        )

        term_order = np.lexsort((item, term))
        item = item[term_order]
        term = term[term_order]
        impact = impact[term_order]
        is_pooled = is_pooled[term_order]
        self._items = item.tolist()
        self._impacts = impact.tolist()
        self._blocks, block_starts = np.unique(
            term * self._n_blocks + item // block_size, return_index=True
        )
        self._postings = np.append(block_starts, len(item))
        self._block_max = np.maximum.reduceat(impact, block_starts)

        unpooled_max = np.maximum.reduceat(np.where(is_pooled, 0, impact), block_starts)
        unpooled_idx = np.flatnonzero(unpooled_max)
        unpooled_terms, self._walked_block = np.divmod(
            self._blocks[unpooled_idx], self._n_blocks
        )
        self._walked_max = unpooled_max[unpooled_idx]
        self._n_walked = np.bincount(unpooled_terms, minlength=len(vocabulary))
        self._first_walked = sizes_to_offsets(self._n_walked)

    def search(
        self, query: np.ndarray, term: np.ndarray
    ) -> Iterator[tuple[int, int, float]]:
        """Yield ``(query, item, score)`` matches, given parallel arrays of query ids and indices into ``terms``."""
        pairs = distinct(query << 32 | term)
        query, term = pairs >> 32, pairs & 0xFFFFFFFF
        candidate_queries, candidate_blocks = self._live_blocks(query, term)
        starts = np.searchsorted(query, candidate_queries)
        candidate_idx, pair_idx = expand_ranges(
            starts, np.searchsorted(query, candidate_queries, "right") - starts
        )
        block_keys = term[pair_idx] * self._n_blocks + candidate_blocks[candidate_idx]
        block_idx = np.searchsorted(self._blocks[:-1], block_keys)
        exists = self._blocks[block_idx] == block_keys
        candidate_idx = candidate_idx[exists]
        block_idx = block_idx[exists]
        block_groups = np.split(
            block_idx,
            np.searchsorted(candidate_idx, np.arange(1, len(candidate_queries))),
        )
        for query_id, blocks in zip(
            candidate_queries.tolist(), block_groups, strict=False
        ):
            yield from ((query_id, item, score) for item, score in self._wand(blocks))

    def _live_blocks(
        self, query: np.ndarray, term: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pair_idx, entry_idx = expand_ranges(
            self._first_walked[term], self._n_walked[term]
        )
        keys, key_idx = np.unique(
            query[pair_idx] * self._n_blocks + self._walked_block[entry_idx],
            return_inverse=True,
        )
        query, block = np.divmod(keys, self._n_blocks)
        is_candidate = (
            np.bincount(key_idx, self._walked_max[entry_idx]) + self._pooled_max[block]
            >= self._threshold
        )
        return query[is_candidate], block[is_candidate]

    def _wand(self, blocks: np.ndarray) -> Iterator[tuple[int, float]]:
        """Run WAND on one block. The pivot is the first cursor at which the summed block maxima reach the threshold."""
        items, threshold = self._items, self._threshold
        ranges = (
            self._postings[blocks].tolist(),
            self._postings[blocks + 1].tolist(),
            self._block_max[blocks].tolist(),
        )
        cursors = sorted(
            (items[pos], pos, stop, bound)
            for pos, stop, bound in zip(*ranges, strict=True)
        )
        while (
            pivot := bisect_left(
                list(accumulate(cursor[3] for cursor in cursors)), threshold
            )
        ) < len(cursors):
            target = cursors[pivot][0]
            if cursors[0][0] == target:
                score = sum(
                    self._impacts[pos] for item, pos, _, _ in cursors if item == target
                )
                if score >= threshold:
                    yield target, score
                target += 1
            advanced = (
                (bisect_left(items, target, pos, stop), stop, bound)
                for _, pos, stop, bound in cursors
            )
            cursors = sorted(
                (items[pos], pos, stop, bound)
                for pos, stop, bound in advanced
                if pos < stop
            )
