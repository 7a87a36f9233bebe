"""The NumPy code that runs inside tasks, against plain Python."""

from __future__ import annotations

import itertools
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from rankloom.llm import tokens
from rankloom.llm.codebooks import Codebooks
from rankloom.llm.ftrl import FtrlOptimizer
from rankloom.llm.hilbert import hilbert_keys
from rankloom.llm.passages import find_anchor_runs, locate_repeats
from rankloom.llm.wand import BlockMaxIndex
from rankloom.llm.words import SortedHashIndex, TokenizedTexts

TEXT_FRAGMENTS = [
    *" \t\n\r\x0b\x1c\0.,'aé1€漢😀\u00a0\u2003\u3000\u0085",
    "  ",
    "the",
    "'s",
    "abcdefgh",
    "<|endoftext|>",
    "Жук",
]
TEXTS = st.lists(
    st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=30).map("".join),
    min_size=1,
    max_size=5,
)
SMALL_VOCAB_DOCS = st.lists(
    st.lists(st.sampled_from("abc"), max_size=25), min_size=1, max_size=4
)
HYPOTHESIS_SETTINGS = settings(deadline=None, max_examples=300, database=None)


@HYPOTHESIS_SETTINGS
@given(TEXTS)
def test_words_and_their_hashes(texts):
    found = TokenizedTexts.exact(pa.array(["sliced off", *texts])[1:])
    expected = [re.findall(r"[^\x20\x09-\x0D]+", text) for text in texts]
    strings = found.strings(np.arange(len(found))).to_pylist()
    assert [
        strings[start:stop] for start, stop in itertools.pairwise(found.bounds)
    ] == expected
    assert (
        len(set(zip(strings, found.hashes.tolist(), strict=True)))
        == len(set(strings))
        == len(set(found.hashes))
    )


def test_folded_words_ignore_case_and_punctuation():
    found = TokenizedTexts.folded(
        pa.array(["«Über» all—THE\u00a0“words”, 42!", "", "漢。字"])
    )
    assert found.strings(np.arange(len(found))).to_pylist() == [
        "über",
        "all",
        "the",
        "words",
        "42",
        "漢",
        "字",
    ]


@HYPOTHESIS_SETTINGS
@given(st.sets(st.integers(0, 2**64 - 1)), st.lists(st.integers(0, 2**64 - 1)))
def test_hash_slots(known, others):
    known, asked = sorted(known), [*others, *known]
    at, slots = SortedHashIndex(np.array(known, np.uint64)).find(
        np.array(asked, np.uint64)
    )
    assert list(zip(at, slots, strict=True)) == [
        (no, known.index(x)) for no, x in enumerate(asked) if x in known
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_word_encoder_gives_the_tokenizers_ids(name, monkeypatch):
    tokenizer_file = os.path.join(os.environ["TOKENIZER_DIR"], name)
    tokenizer = Tokenizer.from_file(tokenizer_file)
    encoder = tokens.WordEncoder(tokenizer_file)
    monkeypatch.setattr(tokens, "_SCAN_BYTES", 16)

    @settings(HYPOTHESIS_SETTINGS, max_examples=1000)
    @given(TEXTS)
    def agrees(texts):
        ids, offsets = tokens.flatten_token_ids(
            encoder.encode(pa.array(["sliced off", *texts]))[1:]
        )
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        assert [own.tolist() for own in np.split(ids, offsets[1:-1])] == expected

    agrees()


@pytest.mark.parametrize(("dimensions", "bits"), [(1, 4), (2, 4), (3, 3), (6, 2)])
def test_hilbert_curve_visits_every_cell_by_single_steps(dimensions, bits):
    cells = np.array(list(itertools.product(range(2**bits), repeat=dimensions)))
    keys = hilbert_keys(cells, bits)
    assert sorted(keys) == list(range(len(cells)))
    assert (np.abs(np.diff(cells[np.argsort(keys)], axis=0)).sum(axis=1) == 1).all()


@HYPOTHESIS_SETTINGS
@given(SMALL_VOCAB_DOCS, st.integers(1, 3), st.integers(0, 5))
def test_equal_windows_share_an_anchor_in_different_runs(texts, anchor_words, more):
    window = anchor_words + more
    runs = find_anchor_runs(
        pa.array(map(" ".join, texts), pa.string()), window, anchor_words
    )
    anchors, n_windows = {}, 0
    for text_no, start, stop, anchor in zip(*runs.values(), strict=True):
        own = {tuple(texts[text_no][at : at + window]) for at in range(start, stop)}
        n_windows += len(own)
        assert all(anchors.setdefault(words, anchor) == anchor for words in own)
    assert n_windows == sum(max(len(text) - window + 1, 0) for text in texts)


@HYPOTHESIS_SETTINGS
@given(
    SMALL_VOCAB_DOCS,
    st.integers(1, 5),
    st.lists(st.integers(1, 2), min_size=4, max_size=4),
    SMALL_VOCAB_DOCS,
)
def test_automaton_covers_exactly_the_recurring_windows(texts, window, copies, others):
    copies = copies[: len(texts)]
    everything = [
        *others,
        *(text for text, n in zip(texts, copies, strict=True) for _ in range(n)),
    ]
    counts = Counter(
        tuple(text[at : at + window])
        for text in everything
        for at in range(len(text) - window + 1)
    )
    expected = {
        (no, at + step)
        for no, text in enumerate(texts)
        for at in range(len(text) - window + 1)
        for step in range(window)
        if counts[tuple(text[at : at + window])] > 1
    }
    foreign = TokenizedTexts.exact(pa.array(map(" ".join, others), pa.string()))
    elsewhere = foreign.run_hashes(window)[foreign.run_starts(window)].view(np.int64)
    spans = locate_repeats(
        pa.array(map(" ".join, texts), pa.string()), np.array(copies), elsewhere, window
    )
    assert {
        (no, at) for no, start, stop in spans.tolist() for at in range(start, stop)
    } == expected


@pytest.mark.parametrize(
    ("threshold", "block_items"), [(0.2, 1), (0.5, 8), (0.7, 64), (1.0, 3)]
)
def test_block_max_wand_finds_all_items_above_the_threshold(threshold, block_items):
    draw = np.random.default_rng(0)
    impacts = draw.random((90, 40)) * (draw.random((90, 40)) < 1 / np.arange(1, 41))
    impacts /= impacts.sum(axis=1, keepdims=True)
    item, term = np.nonzero(impacts)
    index = BlockMaxIndex(
        item, term.astype(np.uint64), impacts[item, term], threshold, block_items
    )
    queries = draw.random((200, 40)) < 0.3
    query, term = np.nonzero(queries)
    known, slots = index.terms.find(term.astype(np.uint64))
    found = {(no, item): score for no, item, score in index.search(query[known], slots)}
    scores = queries @ impacts.T
    assert found
    assert found == pytest.approx(
        {tuple(pair): scores[*pair] for pair in np.argwhere(scores >= threshold - 1e-9)}
    )


def test_cells_are_traversed_by_summed_distance():
    draw = np.random.default_rng(0)
    codebooks = Codebooks.fit(draw.normal(size=(200, 5)), 7)
    query = draw.normal(size=5)
    centres = np.array([[*a, *b] for a in codebooks.first for b in codebooks.second])
    order = list(codebooks.traverse(query))
    assert order == np.argsort(np.linalg.norm(centres - query, axis=1)).tolist()
    assert codebooks.cells(query[None]) == order[0]


def test_ftrl_without_penalties_is_adaptive_gradient_descent():
    draw = np.random.default_rng(0)
    examples = [
        (np.flatnonzero(draw.random(6) < 0.5), draw.integers(2)) for _ in range(50)
    ]
    values = draw.random(6) + 0.5
    weights = np.zeros(6)
    squares = np.zeros(6)
    for active, label in examples:
        gradient = (
            1 / (1 + np.exp(-weights[active] @ values[active])) - label
        ) * values[active]
        squares[active] += gradient**2
        weights[active] -= 0.3 / (1 + np.sqrt(squares[active])) * gradient
    ftrl = FtrlOptimizer(alpha=0.3, beta=1, l1=0, l2=0)
    state = np.zeros((2, 6))
    ftrl.learn(*state, values, examples)
    assert ftrl.weights(*state) == pytest.approx(weights)
    assert not FtrlOptimizer(l1=np.abs(state[0]).max()).weights(*state).any()
