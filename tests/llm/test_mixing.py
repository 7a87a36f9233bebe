from __future__ import annotations

import re
from collections import Counter
from fractions import Fraction
from itertools import cycle

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankloom.llm import mixing, queries
from rankloom.llm.mixing import (
    MixtureConfig,
    mix_sources,
    permute_index,
    assign_cyclic_weights,
)
from tests.llm import corpus

DOCS_SCHEMA = "doc_id bigint, source string, text string"


def tokenize(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def compute_reference_targets(rows: list[tuple]) -> tuple[Counter, dict]:
    sizes = Counter()
    for _, source, text in rows:
        sizes[source] += len(tokenize(text))
    sorted_sources = sorted(sizes, key=lambda source: (source is None, source or ""))
    weights = dict(zip(sorted_sources, cycle((5, 2, 1)), strict=False))
    targets = dict.fromkeys(sizes, 0)
    remaining = sum(sizes.values())
    while remaining:
        uncapped = {
            source: weight
            for source, weight in weights.items()
            if targets[source] < 3 * sizes[source]
        }
        for source, weight in uncapped.items():
            targets[source] = min(
                targets[source] + Fraction(remaining * weight, sum(uncapped.values())),
                3 * sizes[source],
            )
        remaining = sum(sizes.values()) - sum(targets.values())
    return sizes, targets


def assert_meets_targets(result: list, rows: list[tuple]) -> None:
    sizes, targets = compute_reference_targets(rows)
    assert Counter((row.doc_id, row.source, row.size) for row in result) == Counter(
        (doc_id, source, len(tokenize(text))) for doc_id, source, text in rows
    )
    for row in result:
        assert (row.source_size, row.target) == (
            sizes[row.source],
            pytest.approx(float(targets[row.source])),
        )
        epochs = row.target / max(row.source_size, 1)
        assert (
            np.floor(epochs) * row.size
            <= row.taken
            <= min(np.ceil(epochs), 3) * row.size
        )
    for source, target in targets.items():
        assert (
            abs(sum(row.taken for row in result if row.source == source) - target)
            <= 0.5
        )


def test_job_meets_token_targets(spark, small_dir, no_python_workers):
    rows = corpus.read(small_dir, "documents", "doc_id", "source", "text")
    assert_meets_targets(queries.mixed_sources(spark, small_dir).collect(), rows)


def test_blocks_contain_sampled_tokens_regardless_of_execution_plan(
    spark, set_limits, monkeypatch
):
    sources = ["a", "b", "c", "hot", "hot", "hot", "hot"]
    rows = [
        (i, sources[i % 7], " ".join(f"{i}:{pos}" for pos in range(i % 23)))
        for i in range(400)
    ]
    config = MixtureConfig(block_tokens=16, shard_blocks=20)

    def collect_and_check_blocks(partitions: int) -> list:
        docs = corpus.table(spark, rows, DOCS_SCHEMA, partitions)
        mixture = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)), config)
        blocks = sorted(mixture.blocks(docs).collect())
        documents = mixture.documents.collect()
        assert_meets_targets(documents, rows)
        tokens_per_doc = Counter(
            int(token.split(":")[0])
            for block in blocks
            for token in block.text.split(" ")
        )
        assert tokens_per_doc == {
            row.doc_id: row.taken for row in documents if row.taken
        }
        return blocks

    blocks = collect_and_check_blocks(partitions=1)
    assert [(block.shard, block.slot) for block in blocks] == [
        divmod(i, 20) for i in range(len(blocks))
    ]
    assert all(block.n_tokens == len(block.text.split(" ")) <= 16 for block in blocks)
    assert sum(block.n_tokens < 16 for block in blocks) <= 3 * 4
    set_limits(task_rows=7, broadcast_bytes=-1)
    monkeypatch.setattr(mixing, "_STRETCH", 9)
    assert collect_and_check_blocks(partitions=5) == blocks


def test_counts_per_shard_follow_multinomial_distribution(spark):
    docs = corpus.table(
        spark,
        [(i, source, "token " * 20_000) for i, source in enumerate("abc")],
        DOCS_SCHEMA,
    )
    weights = corpus.table(
        spark, [("a", 2), ("a", 1), ("b", 1)], "source string, weight int"
    )
    pieces = mix_sources(
        docs, weights, MixtureConfig(share=1 / 3, block_tokens=1, shard_blocks=50)
    ).pieces.collect()
    counts = np.bincount([piece.shard for piece in pieces if piece.doc.id == 0])
    assert {piece.doc.id for piece in pieces} == {0, 1}
    assert (counts.mean(), counts.var()) == (
        37.5,
        pytest.approx(50 * 0.75 * 0.25, rel=0.25),
    )
    assert np.mean(
        [piece.start for piece in pieces if piece.doc.id == 1]
    ) == pytest.approx(10_000, rel=0.05)


@pytest.mark.parametrize("size", [1, 2, 97, 1024])
def test_permute_index_is_bijective(spark, size):
    permuted = (
        spark.range(size)
        .select(
            *(permute_index(F.col("id"), F.lit(size), F.lit(key)) for key in (0, 1))
        )
        .collect()
    )
    first, second = map(list, zip(*permuted, strict=True))
    assert sorted(first) == sorted(second) == list(range(size))
    assert (
        size < 3
        or np.abs(np.corrcoef([first, second, range(size)]) - np.eye(3)).max() < 0.3
    )


def test_edge_case_rows(spark):
    rows = [
        (1, None, "no source"),
        (2, "", None),
        (3, "Z", ""),
        (None, "a", "no\tid here"),
        (4, "blank", " \n"),
    ]
    rows += [(5, "é", "twice over")] * 2 + [
        (6, "￿", corpus.generate_text("long", 30_000))
    ]
    rows += [
        (7, "\U0001f600", corpus.generate_text("emoji", 9000)),
        (8, "b", corpus.generate_text("tied", 9000)),
    ]
    docs = corpus.with_conflicting_columns(
        corpus.table(spark, rows, DOCS_SCHEMA)
    ).selectExpr("*", "-1 AS size", "0 AS weight")
    assert_meets_targets(
        mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1))).documents.collect(),
        rows,
    )


@pytest.mark.parametrize("rows", [[], [(1, "a", None)]], ids=["no rows", "no tokens"])
def test_empty_input_produces_empty_mixture(spark, rows):
    docs = corpus.table(spark, rows, DOCS_SCHEMA)
    mixture = mix_sources(docs, assign_cyclic_weights(docs, (5, 2, 1)))
    assert mixture.pieces.isEmpty()
    assert_meets_targets(mixture.documents.collect(), rows)
