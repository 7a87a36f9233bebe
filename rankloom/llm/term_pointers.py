"""Count terms by sorting pointers into a text buffer with multikey quicksort (Bentley and Sedgewick, 1997)."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankloom.llm.words import (
    TokenizedTexts,
    sizes_to_offsets,
    expand_ranges,
    to_utf8_buffers,
)

# Lowercases ASCII letters, leaves non-ASCII bytes unchanged, and maps every term delimiter to zero.
_CASE_FOLD_TABLE = bytes(
    byte if byte > 127 else ord(chr(byte).lower()) * chr(byte).isalpha()
    for byte in range(256)
)

# A sort key is eight bytes of a term, zero-padded past the end of the term.
_KEY_BYTES = 8
_KEY_MASKS = np.array(
    [(1 << 64) - (1 << 64 - 8 * n_bytes) for n_bytes in range(_KEY_BYTES + 1)],
    np.uint64,
)
# Few terms share a prefix this long, so those are compared as full strings instead of key by key.
_MAX_SORT_DEPTH = 64


def extract_terms(texts: pa.Array) -> TokenizedTexts:
    """Extract runs of ASCII letters and non-ASCII characters, with A-Z lowercased, as pointers into one buffer."""
    data, offsets = to_utf8_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )
    folded = np.frombuffer(
        bytearray(data).translate(_CASE_FOLD_TABLE) + bytes(_KEY_BYTES), np.uint8
    )
    edges = np.flatnonzero(np.diff(folded != 0, prepend=False))
    return TokenizedTexts(folded, edges, np.searchsorted(edges, offsets) // 2)


def count_terms(
    texts: pa.Array, groups: np.ndarray
) -> tuple[np.ndarray, pa.Array, np.ndarray, np.ndarray]:
    """For each (term, group) pair, return a text index from the group, the term, and its term and document frequency.

    ``groups`` holds the group number of each text, in ascending order. The sort is stable, so within a run of equal
    terms the pointers of each group, and of each text, are contiguous.
    """
    terms = extract_terms(texts)
    order, is_new_term = sort_terms(terms)
    text_idx = terms.text_no[order]
    is_new_text = is_new_term | (np.diff(text_idx, prepend=-1) != 0)
    run_starts = np.flatnonzero(
        is_new_term | (np.diff(groups[text_idx], prepend=-1) != 0)
    )
    n_texts = np.add.reduceat(is_new_text, run_starts, dtype=np.int64)
    return (
        text_idx[run_starts],
        terms.strings(order[run_starts]),
        np.diff(run_starts, append=len(order)),
        n_texts,
    )


class _UnsortedSlices(NamedTuple):
    """Ranges of the output that are not yet sorted, with their ``pointers`` and ``keys`` concatenated.

    Slice ``i`` covers ``size[i]`` positions starting at ``place[i]``, and its terms share a ``depth[i]``-byte prefix.
    """

    place: np.ndarray
    size: np.ndarray
    depth: np.ndarray
    pointers: np.ndarray
    keys: np.ndarray

    def only(self, mask: np.ndarray) -> _UnsortedSlices:
        indices = np.flatnonzero(np.repeat(mask, self.size))
        return _UnsortedSlices(
            *(values[mask] for values in self[:3]),
            self.pointers[indices],
            self.keys[indices],
        )


def sort_terms(terms: TokenizedTexts) -> tuple[np.ndarray, np.ndarray]:
    """Return the term indices in stable byte order, and a mask marking the start of each run of equal terms.

    Each iteration does a three-way partition of every slice around a pivot key. The equal partition advances to its
    next key, or is finished if its terms have no bytes left.
    """
    starts, ends = terms.edges[::2], terms.edges[1::2]
    key_windows = np.ndarray(
        len(terms.data) - _KEY_BYTES + 1, ">u8", terms.data, strides=(1,)
    )
    order = np.empty(len(terms), np.intp)
    is_run_start = np.zeros(len(terms), bool)
    rng = np.random.default_rng(0)

    def read_keys(pointers: np.ndarray, depth: np.ndarray | int) -> np.ndarray:
        offsets = starts[pointers] + depth
        return (
            key_windows[offsets]
            & _KEY_MASKS[np.minimum(ends[pointers] - offsets, _KEY_BYTES)]
        )

    def sort_as_strings(start: int, pointers: np.ndarray) -> None:
        strings = terms.strings(pointers)
        sort_idx = pc.sort_indices(strings).to_numpy()
        strings = strings.take(sort_idx)
        span = slice(start, start + len(pointers))
        order[span], is_run_start[span] = pointers[sort_idx], np.append(
            True, pc.not_equal(strings[1:], strings[:-1])
        )

    all_pointers = np.arange(len(terms), dtype=np.int32)
    slices = _UnsortedSlices(
        *np.array([[0], [len(terms)], [0]]), all_pointers, read_keys(all_pointers, 0)
    )
    while len(slices.pointers):
        sample_idx = sizes_to_offsets(slices.size)[:-1] + (
            rng.random((3, 1)) * slices.size
        ).astype(np.intp)
        a, b, c = slices.keys[sample_idx]
        pivots = np.maximum(np.minimum(a, b), np.minimum(np.maximum(a, b), c))
        lower, equal, higher = _split(slices, pivots)

        is_finished = (pivots & 0xFF == 0) | (equal.size == 1)
        is_deep = ~is_finished & (equal.depth >= _MAX_SORT_DEPTH)
        finished, deep, remaining = (
            equal.only(mask) for mask in (is_finished, is_deep, ~is_finished & ~is_deep)
        )
        (
            order[expand_ranges(finished.place, finished.size)[1]],
            is_run_start[finished.place],
        ) = (finished.pointers, True)
        for start, pointers in zip(
            deep.place, np.split(deep.pointers, np.cumsum(deep.size))[:-1], strict=True
        ):
            sort_as_strings(start, pointers)

        depth = remaining.depth + _KEY_BYTES
        remaining = remaining._replace(
            depth=depth,
            keys=read_keys(remaining.pointers, np.repeat(depth, remaining.size)),
        )
        slices = _UnsortedSlices(
            *map(np.concatenate, zip(lower, remaining, higher, strict=True))
        )
    return order, is_run_start


def _split(slices: _UnsortedSlices, pivots: np.ndarray) -> list[_UnsortedSlices]:
    """Partition each slice into keys less than, equal to and greater than its pivot, dropping empty partitions."""
    pivot_per_key = np.repeat(pivots, slices.size)
    bounds = sizes_to_offsets(slices.size)
    starts, partitions = slices.place, []
    for compare in (np.less, np.equal, np.greater):
        indices = np.flatnonzero(compare(slices.keys, pivot_per_key))
        sizes = np.diff(np.searchsorted(indices, bounds))
        nonempty = sizes > 0
        partitions.append(
            _UnsortedSlices(
                starts[nonempty],
                sizes[nonempty],
                slices.depth[nonempty],
                slices.pointers[indices],
                slices.keys[indices],
            )
        )
        starts = starts + sizes
    return partitions
