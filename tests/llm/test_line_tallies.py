"""Test that letter and shingle counts skip the edit distance for unrelated lines without losing any matches."""

from __future__ import annotations

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from rankloom.llm.fuzzy_lines import LineMatchConfig, dedup_lines
from rankloom.llm.line_tallies import (
    min_edits_from_letters,
    min_edits_from_shingles,
    letter_tally,
    shingle_tally,
)
from rankloom.sources.tables import create_small_dataframe
from tests.llm import corpus


def test_tally_bounds_never_exceed_edit_distance(spark):
    # Synthetic lines, deliberately corrupted.
    rng = random.Random(0)
    alphabet = "abcáö𐐨語 "
    rows = []
    for _ in range(400):
        line = rng.choices(alphabet, k=rng.randint(1, 9)) * rng.randint(1, 9)
        edited = list(line)
        for _ in range(rng.randint(0, len(line) // 2)):
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        rows.append(("".join(line), "".join(edited)))
    a, b = F.col("a"), F.col("b")
    max_length = F.greatest(F.length(a), F.length(b))
    tallies = (
        tally(line) for tally in (letter_tally, shingle_tally) for line in (a, b)
    )
    pairs = (
        create_small_dataframe(spark, rows, "a string, b string")
        .select(a, b, *tallies)
        .toDF(*"abcdef")
    )
    bounds = min_edits_from_letters(
        pairs.c, pairs.d, max_length
    ), min_edits_from_shingles(pairs.e, pairs.f, max_length)
    result = pairs.select(a, b, F.levenshtein(a, b), *bounds).collect()
    for *lines, n_edits, letter_bound, shingle_bound in result:
        shorter, longer = sorted(lines, key=len)
        letter_counts = [
            Counter(ord(letter) % 32 for letter in line) for line in (longer, shorter)
        ]
        shingle_counts = [
            Counter(f"{line}  "[pos : pos + 3] for pos in range(len(line)))
            for line in (longer, shorter)
        ]
        assert (letter_counts[0] - letter_counts[1]).total() == letter_bound <= n_edits
        assert (
            pytest.approx((shingle_counts[0] - shingle_counts[1]).total() / 3)
            == shingle_bound
            <= n_edits
        )


def test_long_lines_with_different_letters_skip_edit_distance(spark, monkeypatch):
    def fail_on_unrelated_lines(config, a, b):
        return F.when(F.ascii(a) == F.ascii(b), True).otherwise(
            F.raise_error("a needless check")
        )

    monkeypatch.setattr(LineMatchConfig, "similar", fail_on_unrelated_lines)
    # Synthetic spam: each word is repeated to form lines of two different lengths.
    rows = list(
        enumerate(f"{word} " * n for word in ("buy", "now", "ads") for n in (500, 520))
    )
    assert {
        row.doc_id
        for row in dedup_lines(corpus.table(spark, rows)).collect()
        if row.text
    } == {0, 2, 4}
