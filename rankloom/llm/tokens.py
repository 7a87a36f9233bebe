"""Batched byte-level BPE tokenization that encodes each distinct word only once."""

from __future__ import annotations

import json
import re
from functools import cached_property
from itertools import chain
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import tiktoken
from tokenizers import Tokenizer

from rankloom.llm.words import array_from_buffers, sizes_to_offsets, to_utf8_buffers

# Byte-level BPE pre-tokenizes with this pattern. It maps printable bytes to themselves and the rest to U+0100 onward.
_PRETOKENIZER_PATTERN = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
)
_PRINTABLE_BYTES = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
_CODE_POINT_TO_BYTE = dict(
    enumerate(sorted(set(range(256)) - _PRINTABLE_BYTES), start=0x100)
)

_WORDS_PER_CALL = 128
_LONG_WORD_BYTES = 256
_SCAN_BYTES = 1 << 18

# Byte class flags. An _OPAQUE byte may start whitespace or a special token; a _RARE byte may start a special token
# or a character above U+07FF.
_SPACE = 1
_ALNUM = 2
_STOP = 4
_OPAQUE = 8
_RARE = 16
_BYTE_CLASS_TABLE = bytes(
    _SPACE * (byte == 32)
    | _ALNUM * bytes([byte]).isalnum()
    | _STOP * (byte in b".,\n")
    | _OPAQUE * (byte <= 32 or byte in b"<\xc2\xe1\xe2\xe3")
    | _RARE * (byte in b"<" or byte >= 0xE0)
    for byte in range(256)
)


class WordEncoder:
    """Produces the same token ids as ``Tokenizer.encode(text, add_special_tokens=False)``, several times faster.

    Byte-level BPE never merges across the space before a word, or between a letter and a following period, comma or
    newline. Texts are split at those boundaries, and each distinct word in a batch is encoded once by ``tiktoken``
    with the same vocabulary. Very long words, and words that may contain a special token or characters on which the
    libraries' Unicode versions differ, fall back to the original tokenizer. If the tokenizer is not plain byte-level
    BPE, whole texts fall back to it.
    """

    def __init__(self, tokenizer_file: str):
        self._definition = Path(tokenizer_file).read_text(encoding="utf-8")
        self._spellings, self._n_ranked = _parse_bpe_vocabulary(self._definition)

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of byte strings that concatenate to its token ids in little-endian uint32."""
        if not self._spellings:
            encoded = [
                np.array(self._tokenize(text), "<u4").tobytes()
                for text in texts.to_pylist()
            ]
            return pa.array([[id_bytes] for id_bytes in encoded], pa.list_(pa.binary()))
        data, text_offsets = to_utf8_buffers(texts)
        boundaries = _find_token_boundaries(data, text_offsets)
        words = pc.dictionary_encode(array_from_buffers(data, boundaries, pa.string()))
        ids = pa.DictionaryArray.from_arrays(
            words.indices, self._encode_distinct(words.dictionary), safe=False
        )
        return pa.ListArray.from_arrays(
            np.searchsorted(boundaries, text_offsets.astype(np.int32)).astype(np.int32),
            ids,
        )

    def _encode_distinct(self, words: pa.Array) -> pa.Array:
        """Return each word's token ids as bytes. Space-prefixed words are encoded in runs, then split by byte length."""
        data, offsets = to_utf8_buffers(words)
        flags = _classify_bytes(np.append(data, np.uint8(32)))
        starts = offsets[:-1]
        needs_fallback = (np.bitwise_or.reduceat(flags, starts) & _RARE > 0) | (
            np.diff(offsets) > _LONG_WORD_BYTES
        )
        extends_run = (
            (flags[starts] & _SPACE > 0)
            & (flags[starts + 1] & _OPAQUE == 0)
            & (np.diff(offsets) > 1)
        )
        extends_run &= needs_fallback == np.roll(needs_fallback, 1)
        extends_run[::_WORDS_PER_CALL] = False
        runs = array_from_buffers(
            data, np.append(starts[~extends_run], len(data)), pa.string()
        ).to_pylist()
        encoders = (
            self._tokenize if fallback else self._ranked.encode_ordinary
            for fallback in needs_fallback[~extends_run].tolist()
        )
        ids = np.fromiter(
            chain.from_iterable(
                encode(run) for encode, run in zip(encoders, runs, strict=True)
            ),
            "<u4",
        )
        id_offsets = np.searchsorted(sizes_to_offsets(self._token_bytes[ids]), offsets)
        return array_from_buffers(ids.view(np.uint8), 4 * id_offsets, pa.binary())

    def _tokenize(self, text: str) -> list[int]:
        return self._tokenizer.encode(text, add_special_tokens=False).ids

    @cached_property
    def _tokenizer(self) -> Tokenizer:
        tokenizer = Tokenizer.from_str(self._definition)
        tokenizer.no_truncation()
        tokenizer.no_padding()
        return tokenizer

    @cached_property
    def _ranked(self) -> tiktoken.Encoding:
        ranks = dict(zip(self._spellings, range(self._n_ranked), strict=False))
        return tiktoken.Encoding(
            "words",
            pat_str=_PRETOKENIZER_PATTERN,
            mergeable_ranks=ranks,
            special_tokens={},
        )

    @cached_property
    def _token_bytes(self) -> np.ndarray:
        return np.fromiter(map(len, self._spellings), np.int16)


def flatten_token_ids(encoded: pa.ListArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated token ids of the encoded texts, and each text's offset into them."""
    id_bytes, word_offsets = to_utf8_buffers(encoded.flatten().cast(pa.binary()))
    list_offsets = encoded.offsets.to_numpy()
    return id_bytes.view("<u4"), word_offsets[list_offsets - list_offsets[0]] // 4


def _parse_bpe_vocabulary(tokenizer_json: str) -> tuple[list[bytes], int]:
    """Return each token's bytes and the number of non-special tokens, or ``([], 0)`` if not plain byte-level BPE.

    Rank-based merging is equivalent to pair-based merging if ids follow merge order and every token encodes to itself.
    """
    config = json.loads(tokenizer_json)
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    special_tokens = config["added_tokens"]
    unsupported_options = [
        config["normalizer"],
        pre_tokenizer.get("add_prefix_space"),
        model.get("dropout"),
    ]
    unsupported_options += [
        model.get("end_of_word_suffix"),
        model.get("continuing_subword_prefix"),
    ]
    if (
        model.get("type"),
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex", True),
    ) != ("BPE", "ByteLevel", True):
        return [], 0
    if any(unsupported_options) or any(
        token["lstrip"] or token["rstrip"] or token["single_word"]
        for token in special_tokens
    ):
        return [], 0
    tokenizer = Tokenizer.from_str(tokenizer_json)
    tokens = [
        tokenizer.id_to_token(token_id)
        for token_id in range(tokenizer.get_vocab_size())
    ]
    n_ranked = len(tokens) - len(special_tokens)
    bpe_model = tokenizer.model
    is_plain_bpe = (
        tokens[256:n_ranked]
        == ["".join(pair).replace(" ", "") for pair in model["merges"]]
        and all(len(bpe_model.tokenize(token)) == 1 for token in tokens[:n_ranked])
        and all(
            re.fullmatch(r"<[\w|/]+>", token, re.ASCII) for token in tokens[n_ranked:]
        )
    )
    return (
        (
            [
                token.translate(_CODE_POINT_TO_BYTE).encode("latin-1")
                for token in tokens
            ],
            n_ranked,
        )
        if is_plain_bpe
        else ([], 0)
    )


def _find_token_boundaries(data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
    """Return the byte offsets where a token is guaranteed to start, plus the end of the data."""
    boundaries = []
    for start in range(0, len(data) + 1, _SCAN_BYTES):
        stop = min(start + _SCAN_BYTES, len(data) + 1)
        window_flags = _classify_bytes(data[max(start - 1, 0) : stop + 1])
        flags = np.pad(
            window_flags,
            (int(start == 0), max(stop + 1 - len(data), 0)),
            constant_values=_OPAQUE,
        )
        before = flags[:-2]
        current = flags[1:-1]
        after = flags[2:]
        is_boundary = ((current & _SPACE > 0) & (after & _OPAQUE == 0)) | (
            (before & _ALNUM > 0) & (current & _STOP > 0)
        )
        is_boundary[
            text_offsets[slice(*np.searchsorted(text_offsets, [start, stop]))] - start
        ] = True
        boundaries.append((np.flatnonzero(is_boundary) + start).astype(np.int32))
    return np.concatenate(boundaries)


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    return np.frombuffer(data.tobytes().translate(_BYTE_CLASS_TABLE), np.uint8)
