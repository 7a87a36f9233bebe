"""Per-task steps of substring deduplication: find anchors, verify passages, match with Aho-Corasick, remove spans."""

from __future__ import annotations

import ahocorasick
import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from rankloom.llm.words import TokenizedTexts, chunks, sizes_to_offsets

# Limits on the depth and size of a single automaton.
_MAX_PASSAGE_WINDOWS = 1024
_MAX_AUTOMATON_WORDS = 500_000


def find_anchor_runs(
    texts: pa.Array, window: int, anchor_words: int
) -> dict[str, np.ndarray]:
    """Split each text's windows into runs ``[start, stop)`` that share one occurrence of their ``anchor``.

    A window's anchor is its minimizer: the smallest hash among its n-grams of ``anchor_words`` words. Identical
    windows therefore have the same anchor and fall in different runs.
    """
    words = TokenizedTexts.exact(texts)
    ngram_hashes = words.run_hashes(anchor_words)
    rolling_min, width = ngram_hashes, 1
    while step := min(width, window - anchor_words + 1 - width):
        rolling_min = np.minimum(rolling_min[:-step], rolling_min[step:])
        width = width + step
    starts = words.run_starts(window)
    anchors = rolling_min[starts]
    text_no = words.text_no[starts]
    is_head = np.ones(len(starts), bool)
    is_head[1:] = (
        (anchors[1:] != anchors[:-1])
        | (ngram_hashes[starts[:-1]] == anchors[:-1])
        | (text_no[1:] != text_no[:-1])
    )
    heads = np.flatnonzero(is_head)
    start = starts[heads] - words.bounds[text_no[heads]]
    stop = start + np.diff(heads, append=len(starts))
    return {
        "text_no": text_no[heads],
        "start": start,
        "stop": stop,
        "anchor": anchors[heads].view(np.int64),
    }


def window_hashes(words: TokenizedTexts, window: int) -> tuple[np.ndarray, np.ndarray]:
    """Return the starting word index and the hash of every window."""
    starts = words.run_starts(window)
    return starts, words.run_hashes(window)[starts].view(np.int64)


def locate_repeats(
    texts: pa.Array, copy_counts: np.ndarray, shared_hashes: np.ndarray, window: int
) -> np.ndarray:
    """Return the word spans of repeated passages as ``(text_no, start, stop)`` rows, merging spans that touch.

    ``copy_counts`` is the number of copies of each text. ``shared_hashes`` holds window hashes found in other shards.
    """
    words = TokenizedTexts.exact(texts)
    starts, stops, is_shared = _verify_repeated_passages(
        words, copy_counts, shared_hashes, window
    )
    word_ids = tuple(
        pc.dictionary_encode(words.strings(np.arange(len(words))))
        .indices.to_numpy()
        .tolist()
    )
    bounds = words.bounds.tolist()
    lengths = stops - starts
    matches = []
    for chunk in chunks(lengths, _MAX_AUTOMATON_WORDS):
        automaton = ahocorasick.Automaton(
            ahocorasick.STORE_INTS, ahocorasick.KEY_SEQUENCE
        )
        for passage in range(chunk.start, chunk.stop):
            automaton.add_word(word_ids[starts[passage] : stops[passage]], passage)
        automaton.make_automaton()
        for text_no in range(len(texts)):
            matches += (
                (text_no, *match)
                for match in automaton.iter(
                    word_ids[bounds[text_no] : bounds[text_no + 1]]
                )
            )
    text_no, last, passage = np.array(matches, np.int64).reshape(-1, 3).T
    # The automaton compares actual words, so a false positive from a hash collision matches only once.
    is_repeated = (
        np.bincount(passage, copy_counts[text_no], len(starts)) > 1
    ) | is_shared
    text_no, stop, length = np.array([text_no, last + 1, lengths[passage]])[
        :, is_repeated[passage]
    ]
    return np.column_stack(
        _runs(words, _span_mask(words, text_no, stop - length, stop))
    )


def _verify_repeated_passages(
    words: TokenizedTexts,
    copy_counts: np.ndarray,
    shared_hashes: np.ndarray,
    window: int,
) -> tuple[np.ndarray, ...]:
    """Return the start and stop of each repeated passage's first occurrence, and whether another shard contains it.

    A passage is a chain of repeated windows that always occur together. Each repeated window belongs to exactly
    one passage, so the passages' occurrences cover exactly the same words as the repeated windows.
    """
    starts, hashes = window_hashes(words, window)
    unique_hashes, first_idx, hash_ids, counts = np.unique(
        hashes, return_index=True, return_inverse=True, return_counts=True
    )
    text_no = words.text_no[starts]
    is_shared = np.isin(unique_hashes, shared_hashes)
    is_repeated = (np.bincount(hash_ids, copy_counts[text_no]) > 1) | is_shared

    next_ids = np.append(np.where(np.diff(text_no) == 0, hash_ids[1:], -1), -1)
    successor = next_ids[first_idx]
    always_adjacent = (
        (successor >= 0)
        & (np.bincount(hash_ids, next_ids == successor[hash_ids]) == counts)
        & (counts[successor] == counts)
    )
    is_chained = (
        always_adjacent
        & is_repeated[successor]
        & (first_idx % _MAX_PASSAGE_WINDOWS > 0)
    )
    is_head = is_repeated.copy()
    is_head[successor[is_repeated & is_chained]] = False
    heads = np.sort(first_idx[is_head])
    tails = np.sort(first_idx[is_repeated & ~is_chained])
    return starts[heads], starts[tails] + window, is_shared[hash_ids[heads]]


def remove_spans(texts: pa.Array, spans: pa.ListArray) -> pa.StructArray:
    """Remove each text's ``(start, stop)`` word spans, returning the remaining text, word counts and merged spans."""
    words = TokenizedTexts.exact(texts)
    n_texts = len(texts)
    n_words = np.diff(words.bounds)
    text_no = np.repeat(
        np.arange(n_texts), pc.list_value_length(spans).fill_null(0).to_numpy()
    )
    mask = _span_mask(
        words, text_no, *(endpoint.to_numpy() for endpoint in spans.flatten().flatten())
    )
    n_removed = np.bincount(words.text_no[mask], minlength=n_texts)
    text_no, *endpoints = _runs(words, mask)
    merged = pa.StructArray.from_arrays(endpoints, ["start", "stop"])
    offsets = pa.array(
        sizes_to_offsets(np.bincount(text_no, minlength=n_texts)), pa.int32()
    )
    columns = {
        "text": words.joined(np.flatnonzero(~mask), n_words - n_removed),
        "n_words": n_words,
        "n_removed": n_removed,
        "removed_spans": pa.ListArray.from_arrays(offsets, merged),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _span_mask(
    words: TokenizedTexts, text_no: np.ndarray, start: np.ndarray, stop: np.ndarray
) -> np.ndarray:
    """Return a boolean mask of the words that fall within any span."""
    n_starts, n_stops = (
        np.bincount(words.bounds[text_no] + endpoint, minlength=len(words) + 1)
        for endpoint in (start, stop)
    )
    return np.cumsum(n_starts - n_stops)[:-1] > 0


def _runs(
    words: TokenizedTexts, mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Convert a word mask to the fewest possible spans; the inverse of ``_span_mask``."""
    indices = np.flatnonzero(mask)
    heads = np.flatnonzero(np.diff(indices + words.text_no[indices], prepend=-2) > 1)
    text_no = words.text_no[indices[heads]]
    start = indices[heads] - words.bounds[text_no]
    return text_no, start, start + np.diff(heads, append=len(indices))
