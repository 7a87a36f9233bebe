from __future__ import annotations

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest
from xxhash import xxh64_intdigest

from rankloom.llm.components import connected_components
from rankloom.llm.near_duplicates import drop_near_duplicates, label_near_duplicates
from rankloom.llm.simhash import find_close_pairs
from rankloom.llm.tables import store
from tests.llm import corpus


def simhash(features: list[bytes]) -> int:
    """Compute the unsigned 64-bit SimHash by majority vote on each bit."""
    hashes = np.array([xxh64_intdigest(feature, 42) for feature in features], np.uint64)
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes >> bit & 1) > len(hashes)
    )


def fingerprint(text: str | None) -> int:
    words = (text or "").encode().lower().split()
    return simhash(
        [b" ".join(words[pos : pos + 3]) for pos in range(max(len(words) - 2, 1))]
        if words
        else []
    )


def make_edge_case_documents() -> list[tuple]:
    base = corpus.generate_text("base", 400)
    variants = [corpus.replace_words(base, *range(0, 9 * n, 9)) for n in range(25)]
    short_texts = [
        None,
        "",
        " \t\n",
        "one",
        "One  TWO",
        "one two",
        "ÉA b c",
        "éa b c",
        "Éa\x0bB\rc",
        "a\u00a0b",
    ]
    rows = list(
        enumerate(
            [
                *variants,
                *short_texts,
                "x " * 70_000,
                *(corpus.generate_text(n, 30) for n in range(10)),
            ],
            start=10,
        )
    )
    rows += [
        (100 + extra, corpus.generate_text(extra, 16_385 + extra)) for extra in (0, 1)
    ] + [(102, "y " * 16_385)]
    return [
        *rows,
        rows[-1],
        (None, base),
        (None, "no id"),
        (3, "same id"),
        (3, "but another text"),
        (-5, base.title()),
    ]


def test_groups_match_brute_force(spark, either_join):
    rows = make_edge_case_documents()
    fingerprints = [fingerprint(text) for _, text in rows]
    edges = [
        (a, b)
        for a, b in combinations(range(len(rows)), 2)
        if (fingerprints[a] ^ fingerprints[b]).bit_count() <= 3
    ]
    groups = corpus.components(range(len(rows)), edges)
    min_doc_ids = {
        i: min({rows[j][0] for j in members} - {None}, default=None)
        for i, members in groups.items()
    }
    result = label_near_duplicates(
        corpus.with_conflicting_columns(corpus.table(spark, rows))
    ).collect()
    assert (
        max(
            (fingerprints[a] ^ fingerprints[b]).bit_count()
            for a in groups
            for b in groups[a]
        )
        > 3
    )
    expected = Counter((rows[i][0], fingerprints[i], min_doc_ids[i]) for i in groups)
    assert (
        Counter(
            (row.doc_id, row.fingerprint % 2**64, row.component_id) for row in result
        )
        == expected
    )


def test_keeps_exactly_one_row_per_group(spark, either_join):
    a = corpus.generate_text("a", 50)
    b = corpus.generate_text("b", 50)
    rows = [
        (2, a),
        (2, a),
        (7, a),
        (None, a),
        (None, b),
        (None, b),
        (5, None),
        (6, ""),
        (9, "alone"),
    ]
    deduplicated = drop_near_duplicates(
        corpus.with_conflicting_columns(corpus.table(spark, rows))
    ).collect()
    assert Counter(row[:2] for row in deduplicated) == Counter(
        [(2, a), (None, b), (5, None), (9, "alone")]
    )
    assert corpus.preserves_conflicting_columns(deduplicated)


def test_keeps_rows_without_duplicates(spark):
    a, b, c = (corpus.generate_text(seed, 50) for seed in "abc")
    rows = [(1, a), (2, a), (2, a), (None, a), (None, b), (1, c), (None, None)]
    deduplicated = drop_near_duplicates(corpus.table(spark, rows)).collect()
    assert Counter(map(tuple, deduplicated)) == Counter(
        [(1, a), (None, b), (1, c), (None, None)]
    )


def test_empty_table(spark):
    assert label_near_duplicates(corpus.table(spark, [])).collect() == []


@pytest.mark.parametrize(
    ("max_distance", "bucket_rows"), [(0, 5), (3, 1000), (3, 40), (6, 100)]
)
def test_splitting_skewed_buckets_preserves_all_pairs(spark, max_distance, bucket_rows):
    rng = random.Random(0)
    base = rng.getrandbits(64)
    cluster = {
        base ^ sum(1 << bit for bit in rng.sample(range(64), rng.randrange(6)))
        for _ in range(400)
    }
    fingerprints = sorted(value - 2**63 for value in cluster)
    fingerprint_table = store(
        corpus.table(spark, zip(fingerprints), "fingerprint bigint"), "fingerprints"
    )
    pairs = find_close_pairs(fingerprint_table, max_distance, bucket_rows)
    expected = [
        (a, b)
        for a, b in combinations(fingerprints, 2)
        if ((a ^ b) % 2**64).bit_count() <= max_distance
    ]
    assert sorted(map(tuple, pairs.rows.collect())) == expected


def test_connected_components_of_path_star_and_pair_graphs(spark, no_python_workers):
    edges = [
        *((n, n + 1) for n in range(300)),
        *((1000, 1001 + n) for n in range(300)),
        (-1, -2),
        (-2, -1),
        (-7, -8),
    ]
    labels = dict(
        connected_components(
            corpus.table(spark, edges, "a bigint, b bigint")
        ).rows.collect()
    )
    expected = corpus.components({node for edge in edges for node in edge}, edges)
    assert {
        node: {other for other in labels if labels[other] == labels[node]}
        for node in labels
    } == expected
    assert all(labels[node] in expected[node] for node in labels)
