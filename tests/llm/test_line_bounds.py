"""Test that cheap lower bounds skip the full edit distance for unrelated lines without losing any matches."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from rankloom.llm import fuzzy_lines, line_tallies
from rankloom.sources.tables import create_small_dataframe
from tests.llm import corpus


def make_corrupted_pairs(spark):
    """Return synthetic lines, each paired with a copy deliberately corrupted at the start, the end or throughout."""
    rng = random.Random(0)
    alphabet = "abcdefghiáö語 "
    rows = []
    for i in range(900):
        line = rng.choices(
            alphabet + "𐐨" * (i % 2), k=rng.randint(1, 90)
        ) * rng.randint(1, 3)
        edited = list(line)
        for _ in range(rng.randint(0, len(line) // 2)):
            offset = rng.randrange(len(edited) // 4 + 1)
            pos = (offset, len(edited) - offset, rng.randrange(len(edited)))[i % 3]
            edited[pos : pos + rng.randint(0, 1)] = rng.choices(
                alphabet, k=rng.randint(0, 1)
            )
        rows.append(("".join(line), "".join(edited)))
    return create_small_dataframe(spark, rows, "a string, b string")


@pytest.mark.parametrize("percent", [30, 80, 90, 100])
def test_both_similarity_checks_match_exact_levenshtein(spark, percent):
    pairs = make_corrupted_pairs(spark)
    config = fuzzy_lines.LineMatchConfig(percent / 100)
    exact = F.expr(
        f"100 * levenshtein(a, b) <= {100 - percent} * greatest(length(a), length(b))"
    )
    result = pairs.select(
        exact,
        config.similar(pairs.a, pairs.b),
        config.similar_by_chance(pairs.a, pairs.b),
    ).collect()
    assert set(result) - {(False,) * 3} == {(True,) * 3}


def test_unrelated_prefix_or_suffix_skips_full_comparison(spark, monkeypatch):
    is_within = fuzzy_lines._is_within

    def fail_on_long_input(a, b, max_edits):
        return F.when(F.length(a) <= 200, is_within(a, b, max_edits)).otherwise(
            F.raise_error("a needless check")
        )

    monkeypatch.setattr(fuzzy_lines, "_is_within", fail_on_long_input)
    shared, unique_a, unique_b = (
        corpus.generate_text(seed, 60)[:250] for seed in range(3)
    )
    rows = [
        (shared + unique_a, shared + unique_b),
        (unique_a + shared, unique_b + shared),
    ]
    pairs = create_small_dataframe(spark, rows, "a string, b string")
    assert (
        pairs.select(
            fuzzy_lines.LineMatchConfig().similar_by_chance(pairs.a, pairs.b)
        ).collect()
        == [(False,)] * 2
    )


def test_lower_bound_never_exceeds_edit_distance(spark):
    pairs = make_corrupted_pairs(spark).withColumn("n_edits", F.levenshtein("a", "b"))
    result = pairs.select(
        fuzzy_lines._edit_distance_lower_bound(pairs.a, pairs.b, pairs.n_edits),
        "n_edits",
    ).collect()
    assert (
        all(bound <= n_edits for bound, n_edits in result)
        and sum(bound > 0 for bound, _ in result) > 400
    )


def test_long_lines_with_reordered_words_skip_edit_distance(spark, monkeypatch):
    monkeypatch.setattr(
        fuzzy_lines, "_is_within", lambda *_: F.raise_error("a needless check").isNull()
    )
    # Synthetic spam: both lines repeat the same words, but only the middle ones keep their position.
    lines = [
        "".join(f"{word} " * 500 for word in words.split())
        for words in ("buy a a a now", "now a a a buy")
    ]
    pairs = create_small_dataframe(spark, [lines], "a string, b string")
    assert pairs.select(
        fuzzy_lines.LineMatchConfig().similar(pairs.a, pairs.b)
    ).collect() == [(False,)]


def test_bucket_maxima_bound_never_exceeds_edit_distance(spark):
    pairs = make_corrupted_pairs(spark).withColumns(
        {f"of_{side}": line_tallies.shingle_tally(F.col(side)) for side in "ab"}
    )
    pairs = pairs.withColumn("ceilings", line_tallies.shingle_bucket_maxima(pairs.of_b))
    bound = line_tallies.min_edits_from_bucket_maxima(
        pairs.of_a, pairs.ceilings, F.greatest(F.length("a"), F.length("b"))
    )
    for row in pairs.withColumns(
        {"bound": bound, "n_edits": F.levenshtein("a", "b")}
    ).collect():
        bucket_maxima = [0] * 1024
        for key, n in row.of_b.items():
            bucket_maxima[key % 1024] = max(bucket_maxima[key % 1024], n)
        max_overlap = sum(
            min(n, bucket_maxima[key % 1024]) for key, n in row.of_a.items()
        )
        assert row.ceilings + [0] * (1024 - len(row.ceilings)) == bucket_maxima
        assert (
            pytest.approx((max(len(row.a), len(row.b)) - max_overlap) / 3)
            == row.bound
            <= row.n_edits
        )
