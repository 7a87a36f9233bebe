"""Vectorized tokenization of text batches into NumPy arrays, without creating a Python object per token."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_NON_SPACE_TABLE = bytes(byte not in b" \t\n\v\f\r" for byte in range(256))
_NON_PUNCTUATION_TABLE = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))
# Two-byte UTF-8 prefixes of the General Punctuation and CJK Symbols blocks, and the lead byte of Latin-1 symbols.
_PUNCTUATION_UTF8_PREFIXES = (0xE280, 0xE281, 0xE380)
_LATIN1_SYMBOL_LEAD_BYTE = 0xC2
# Scripts that are written without spaces, and the full-width punctuation used with them.
_UNSPACED_SCRIPT_PATTERN = (
    r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]"
)
_FULLWIDTH_PUNCTUATION_PATTERN = "[！-／：-＠［-｀｛-･]"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_CHUNK_BYTES = 256 << 10


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijective hash of unsigned 64-bit integers."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def distinct(values: np.ndarray) -> np.ndarray:
    """Return the sorted distinct values. Sorting is several times faster here than the hash-based ``np.unique``."""
    values = np.sort(values)
    return np.append(values[:1], values[1:][values[1:] != values[:-1]])


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the start offset of each consecutive segment, followed by the end offset of the last."""
    return np.append(0, np.cumsum(sizes, dtype=np.int64))


def expand_ranges(
    starts: np.ndarray | int, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand the ranges ``[start, start + size)`` into parallel arrays of range indices and positions."""
    range_idx = np.repeat(np.arange(len(sizes)), sizes)
    return (
        range_idx,
        np.arange(len(range_idx)) + (starts - sizes_to_offsets(sizes)[:-1])[range_idx],
    )


def chunks(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Return consecutive slices whose sizes, excluding each slice's last element, sum to less than ``limit``."""
    chunk_starts = np.flatnonzero(
        np.diff(sizes_to_offsets(sizes)[:-1] // limit, prepend=-1)
    )
    return (
        slice(start, stop)
        for start, stop in pairwise([*chunk_starts.tolist(), len(sizes)])
    )


def text_chunks(texts: pa.Array, limit: int = _CHUNK_BYTES) -> Iterator[slice]:
    """Return slices of whole texts, small enough for the arrays derived from them to fit in the CPU cache."""
    return chunks(pc.binary_length(texts).to_numpy() + 1, limit)


def to_utf8_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes and the offsets of a string array, which must not contain nulls."""
    texts = texts.cast(pa.large_binary())
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]], offsets - offsets[0]


def array_from_buffers(
    data: np.ndarray, offsets: np.ndarray, data_type: pa.DataType
) -> pa.Array:
    """Build a ``pa.string()`` or ``pa.binary()`` array from bytes and offsets, without copying the bytes."""
    buffers = [None, pa.array(offsets, pa.int32()).buffers()[1], pa.py_buffer(data)]
    return pa.Array.from_buffers(data_type, len(offsets) - 1, buffers)


@dataclass(frozen=True)
class TokenizedTexts:
    """Token ``i`` is ``data[edges[2i]:edges[2i + 1]]``, and text ``t`` has the tokens ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    edges: np.ndarray
    bounds: np.ndarray

    @classmethod
    def exact(cls, texts: pa.Array) -> TokenizedTexts:
        """Tokenize on ASCII whitespace, without normalization."""
        data, offsets = _to_space_terminated_buffers(texts)
        return cls._from_mask(data, offsets, _classify_bytes(data, _NON_SPACE_TABLE))

    @classmethod
    def folded(cls, texts: pa.Array) -> TokenizedTexts:
        """Lowercase the texts and tokenize on whitespace and punctuation.

        In scripts that are written without spaces, each character is a token.
        """
        texts = pc.utf8_lower(texts)
        data, offsets = _to_space_terminated_buffers(texts)
        if np.any((data >= 0xE0) & (data != 0xE2)):
            texts = pc.replace_substring_regex(
                texts, _FULLWIDTH_PUNCTUATION_PATTERN, " "
            )
            data, offsets = _to_space_terminated_buffers(
                pc.replace_substring_regex(texts, _UNSPACED_SCRIPT_PATTERN, r" \0 ")
            )
        token_mask = _classify_bytes(data, _NON_PUNCTUATION_TABLE)
        lead_idx = np.flatnonzero(data >= _LATIN1_SYMBOL_LEAD_BYTE)
        prefixes = data[lead_idx].astype(np.int32) << 8 | data[lead_idx + 1]
        for width, is_symbol in (
            (2, data[lead_idx] == _LATIN1_SYMBOL_LEAD_BYTE),
            (3, np.isin(prefixes, _PUNCTUATION_UTF8_PREFIXES)),
        ):
            token_mask[lead_idx[is_symbol, None] + np.arange(width)] = False
        return cls._from_mask(data, offsets, token_mask)

    @classmethod
    def _from_mask(
        cls, data: np.ndarray, offsets: np.ndarray, token_mask: np.ndarray
    ) -> TokenizedTexts:
        edges = np.flatnonzero(np.diff(token_mask, prepend=False))
        return cls(data, edges, np.searchsorted(edges, offsets) // 2)

    def __len__(self) -> int:
        return len(self.edges) // 2

    @cached_property
    def text_no(self) -> np.ndarray:
        """The index of the text that each token belongs to."""
        return np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))

    @cached_property
    def hashes(self) -> np.ndarray:
        """A 64-bit hash of each token, computed eight bytes at a time."""
        starts, ends = self.edges[::2], self.edges[1::2]
        n_limbs = (ends - starts + 7) >> 3
        token_idx, limb_idx = expand_ranges(0, n_limbs)
        limb_starts = starts[token_idx] + (limb_idx << 3)
        uint64_view = np.ndarray(
            len(self.data),
            "<u8",
            np.append(self.data, np.zeros(8, np.uint8)),
            strides=(1,),
        )
        excess_bits = (np.maximum(limb_starts + 8 - ends[token_idx], 0) << 3).view(
            np.uint64
        )
        limb_hashes = mix64(
            (uint64_view[limb_starts] << excess_bits)
            + excess_bits
            + limb_idx.view(np.uint64) * _HASH_MULTIPLIER
        )
        return np.diff(
            np.cumsum(limb_hashes)[np.cumsum(n_limbs) - 1], prepend=np.uint64(0)
        )

    def run_hashes(self, length: int) -> np.ndarray:
        """Return a rolling hash of each n-gram of ``length`` tokens. ``run_starts`` selects those within one text."""
        n_ngrams = max(len(self) - length + 1, 0)
        powers = np.cumprod(np.full(len(self), _HASH_MULTIPLIER, np.uint64))
        inverse_powers = np.cumprod(
            np.full(n_ngrams, pow(_HASH_MULTIPLIER, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.append(np.uint64(0), np.cumsum(self.hashes * powers))
        return mix64((prefix_sums[length:] - prefix_sums[:n_ngrams]) * inverse_powers)

    def run_starts(self, length: int) -> np.ndarray:
        """Return the start indices of the n-grams of ``length`` tokens that do not cross a text boundary."""
        end_text_idx = self.text_no[length - 1 :]
        return np.flatnonzero(end_text_idx == self.text_no[: len(end_text_idx)])

    def strings(self, indices: np.ndarray) -> pa.Array:
        """Return the tokens at ``indices`` as strings."""
        return array_from_buffers(
            self.data, np.append(self.edges, len(self.data)), pa.string()
        ).take(2 * indices)

    def joined(self, indices: np.ndarray, sizes: np.ndarray) -> pa.Array:
        """Split the tokens at ``indices`` into consecutive groups of ``sizes`` and join each with single spaces."""
        offsets = pa.array(sizes_to_offsets(sizes), pa.int32())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, self.strings(indices)), " "
        )


def _to_space_terminated_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Like ``to_utf8_buffers``, but append a space to each text so that no token spans two texts."""
    return to_utf8_buffers(
        pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    )


def _classify_bytes(data: np.ndarray, table: bytes) -> np.ndarray:
    return np.frombuffer(bytearray(data).translate(table), bool)


class SortedHashIndex:
    """Index over a sorted array of hashes. A prefix table rejects most missing hashes with a single lookup."""

    def __init__(self, sorted_hashes: np.ndarray):
        self._known = sorted_hashes
        self._shift = 64 - min(len(sorted_hashes).bit_length() + 4, 24)
        self._first = np.full(1 << (64 - self._shift), -1, np.int32)
        prefixes, first_idx = np.unique(sorted_hashes >> self._shift, return_index=True)
        self._first[prefixes] = first_idx

    def find(self, hashes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Return the indices of the matches in ``hashes`` and their slots in the sorted array."""
        slots = self._first[(hashes >> self._shift).view(np.int64)]
        candidate_idx = np.flatnonzero(slots >= 0)
        slots = slots[candidate_idx]
        hashes = hashes[candidate_idx]
        collision_idx = np.flatnonzero(self._known[slots] < hashes)
        slots[collision_idx] = np.searchsorted(self._known[:-1], hashes[collision_idx])
        is_match = self._known[slots] == hashes
        return candidate_idx[is_match], slots[is_match]
