from __future__ import annotations

import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from rankloom.llm.toxicity import ToxicityModel, ToxicityTrainer
from tests.llm import corpus

LABELLED_SCHEMA = "text string, toxic int"
TRAINER = ToxicityTrainer(max_rows=1500, shard_bytes=250_000)


def make_labelled_rows(seeds: range) -> list[tuple]:
    """Generate ``(text, label)`` rows. The toxic phrases are synthetic: a unigram, a bigram and a skip-gram."""
    rows = []
    for seed in seeds:
        toxic = ["grobnak", "mud head", f"go any{seed} away"]
        harmless = ["head mud", "mud", "head", "go away", "away", "go", ""]
        phrase = [*toxic, *harmless][seed % 10]
        rows.append(
            (
                f"{corpus.generate_text(seed, 5 + seed % 37)} {phrase} {corpus.generate_text(-seed, 20)}",
                int(phrase in toxic),
            )
        )
    return rows


@pytest.fixture(scope="module")
def model(spark) -> ToxicityModel:
    edge_cases = [(None, 0), ("", 0), ("grobnak", None), ("tie", 0), ("tie", 1)]
    return TRAINER.fit(
        corpus.with_conflicting_columns(
            corpus.table(
                spark, make_labelled_rows(range(2000)) + edge_cases, LABELLED_SCHEMA
            )
        )
    )


def test_sparse_model_classifies_held_out_texts(spark, model):
    scored = model.score(
        corpus.table(spark, make_labelled_rows(range(5000, 5500)), LABELLED_SCHEMA)
    ).collect()
    assert np.mean([(row.score >= 0.5) == row.toxic for row in scored]) >= 0.99
    assert len(model.weights) < 200


def extract_ngrams(text: str) -> set[tuple]:
    words = re.findall(r"[^\W_]+", text.lower())
    pairs = (
        (a, gap, b) for gap in (1, 2) for a, b in zip(words, words[gap:], strict=False)
    )
    return {("bias", 0), *zip(words), *pairs}


def fit_reference_ftrl(
    examples: list[tuple[set, int]], epochs: int
) -> dict[tuple, float]:
    """Fit FTRL with the default settings and return the nonzero weights, each scaled by its feature value."""
    class_sizes = Counter(label for _, label in examples)
    counts = Counter((gram, label) for ngrams, label in examples for gram in ngrams)
    smoothed_rates = {
        gram: [
            (counts[gram, y] + 2 * class_sizes[y] / len(examples)) / class_sizes[y]
            for y in (0, 1)
        ]
        for gram, _ in counts
    }
    feature_values = {
        gram: abs(math.log(toxic / clean))
        for gram, (clean, toxic) in smoothed_rates.items()
    } | {("bias", 0): 4.0}
    z, n = Counter(), Counter()

    def compute_weight(gram: tuple) -> float:
        return (
            0.0
            if abs(z[gram]) <= 4
            else (math.copysign(4, z[gram]) - z[gram]) / (1 + math.sqrt(n[gram]) + 0.01)
        )

    for ngrams, label in examples * epochs:
        error = (
            1
            / (
                1
                + math.exp(
                    -sum(compute_weight(gram) * feature_values[gram] for gram in ngrams)
                )
            )
            - label
        )
        for gram in ngrams:
            gradient = error * feature_values[gram]
            z[gram] += gradient - (
                math.sqrt(n[gram] + gradient**2) - math.sqrt(n[gram])
            ) * compute_weight(gram)
            n[gram] += gradient**2
    return {
        gram: compute_weight(gram) * value
        for gram, value in feature_values.items()
        if compute_weight(gram)
    }


def test_weights_and_scores_match_reference_without_hashing(spark):
    train_df = corpus.table(spark, make_labelled_rows(range(400)), LABELLED_SCHEMA)
    examples = [
        (extract_ngrams(text), label)
        for text, label in train_df.orderBy(F.xxhash64("text")).collect()
    ]
    support = {("bias", 0), *fit_reference_ftrl(examples, epochs=2)}
    weights = fit_reference_ftrl(
        [(ngrams & support, label) for ngrams, label in examples], epochs=4
    )
    fitted = ToxicityTrainer().fit(train_df)
    assert sorted([*fitted.weights, fitted.bias]) == pytest.approx(
        sorted(weights.values()), abs=1e-3
    )
    for row in fitted.score(
        corpus.table(spark, make_labelled_rows(range(5000, 5100)), LABELLED_SCHEMA)
    ).collect():
        margin = sum(weights.get(gram, 0) for gram in extract_ngrams(row.text))
        assert row.score == pytest.approx(1 / (1 + math.exp(-margin)), abs=1e-3)


def test_handles_edge_case_rows(spark, model):
    long_text = corpus.generate_text("long", 40) + " calm" * 200_000
    rows = [
        (1, None),
        (2, ""),
        (3, f"{long_text} GROBNAK!"),
        (4, long_text),
        (4, long_text),
        (None, "Mud-head"),
    ]
    docs_df = corpus.with_conflicting_columns(corpus.table(spark, rows)).selectExpr(
        "*", "'mine' AS score"
    )
    scores = [row.score for row in model.score(docs_df).orderBy("doc_id").collect()]
    assert [score >= 0.5 for score in scores] == [
        True,
        False,
        False,
        True,
        False,
        False,
    ]
    assert scores[1] == scores[2] == pytest.approx(1 / (1 + np.exp(-model.bias)))
    non_toxic_rows = model.drop_toxic(docs_df).collect()
    assert sorted((row.doc_id, row.score) for row in non_toxic_rows) == [
        (doc_id, "mine") for doc_id in (1, 2, 4, 4)
    ]
    assert corpus.preserves_conflicting_columns(non_toxic_rows)
    assert model.score(docs_df.limit(0)).collect() == []


def test_fit_is_invariant_to_row_order_duplicates_and_slice_size(spark, monkeypatch):
    rows = make_labelled_rows(range(900))
    a = TRAINER.fit(corpus.table(spark, rows, LABELLED_SCHEMA, 1))
    monkeypatch.setattr("rankloom.llm.toxicity._SLICE_VALUES", 500)
    b = TRAINER.fit(corpus.table(spark, rows[::-1] * 2, LABELLED_SCHEMA, 4))
    assert (a.features.tolist(), a.weights.tolist(), a.bias) == (
        b.features.tolist(),
        b.weights.tolist(),
        b.bias,
    )


def test_fit_by_id_broadcast_joins_bounded_label_sample(spark, set_limits, monkeypatch):
    # The full label table exceeds the broadcast limit, but the sample fits.
    set_limits(task_rows=1000, broadcast_bytes=20_000)
    rows = make_labelled_rows(range(1000))
    docs_df = corpus.table(
        spark,
        [(None, "no id"), *((doc_id, text) for doc_id, (text, _) in enumerate(rows))],
    )
    edge_cases = [
        (None, 1),
        *((doc_id, extra_label) for doc_id in range(1000) for extra_label in (0, None)),
    ]
    labels = [*((doc_id, label) for doc_id, (_, label) in enumerate(rows)), *edge_cases]
    monkeypatch.setattr(
        ToxicityTrainer,
        "fit",
        lambda _, joined_df, label_col: (
            corpus.get_executed_plan(joined_df),
            joined_df.collect(),
        ),
    )
    trainer = ToxicityTrainer(max_labels=100)
    (plan, sample), (_, reordered_sample) = (
        trainer.fit_by_id(
            corpus.with_conflicting_columns(docs_df),
            corpus.table(spark, label_rows, "doc_id bigint, toxic int", n_partitions),
        )
        for label_rows, n_partitions in ((labels, 1), (labels[::-1], 4))
    )
    assert "BroadcastHashJoin" in plan
    assert len(sample) == 100 and sorted(sample) == sorted(reordered_sample)
    assert all((row.text, row.label) == rows[row.id] for row in sample)


def test_save_load_round_trip(spark, model, tmp_path):
    model.save(spark, str(tmp_path / "model"))
    loaded = ToxicityModel.load(spark, str(tmp_path / "model"))
    assert all(
        np.array_equal(*pair)
        for pair in zip(vars(loaded).values(), vars(model).values(), strict=True)
    )


@pytest.mark.parametrize(
    ("rows", "toxic"),
    [
        ([], False),
        ([("a", 0)], False),
        ([("a", 1)], True),
        ([("a", 0), ("a", 1)], True),
    ],
    ids=["empty", "clean", "toxic", "a tie is toxic"],
)
def test_fit_handles_empty_or_single_class_data(spark, rows, toxic):
    fitted = TRAINER.fit(corpus.table(spark, rows, LABELLED_SCHEMA))
    assert (
        fitted.score(corpus.table(spark, [(1, "a b")])).first().score >= 0.5
    ) == toxic


def test_fits_only_bias_when_no_feature_repeats(spark):
    fitted = TRAINER.fit(
        corpus.table(
            spark, [("a", 1), *((f"w{i}", 0) for i in range(9))], LABELLED_SCHEMA
        )
    )
    assert len(fitted.weights) == 0 and fitted.bias < 0
