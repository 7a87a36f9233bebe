"""A toxicity classifier: sparse logistic regression over hashed unigrams, bigrams and skip-grams."""

from __future__ import annotations

import logging
import math
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from rankloom.llm.columns import text_or_empty, unnest_columns, nest_columns
from rankloom.llm.ftrl import FtrlOptimizer, sigmoid
from rankloom.llm.tables import MaterializedTable, join_table, discard, store
from rankloom.llm.words import (
    SortedHashIndex,
    TokenizedTexts,
    distinct,
    mix64,
    text_chunks,
)
from rankloom.operators.sketches import sample_by_lowest_hash

log = logging.getLogger(__name__)

# Features are identified by the high 32 bits of their hash.
_COORDINATE_MASK = np.uint64(0xFFFFFFFF << 32)
# Word pairs at these distances are features: bigrams, and skip-grams that skip one word.
_PAIR_DISTANCES = (1, 2)
# Each feature's class counts are smoothed with this many pseudo-examples, split by the class prior. The bias is a
# constant feature.
_SMOOTHING_PSEUDOCOUNT = 2
_BIAS_VALUE = 4.0
_SLICE_VALUES = 1 << 14
# A feature's hash, optimizer state and value take 32 bytes, so the shared state for this many weights is a 64 MB broadcast.
_MAX_WEIGHTS = 1 << 21

Examples = Iterable[tuple[np.ndarray, bool]]


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: the sorted hashes of the features with nonzero weight, their weights, and the bias."""

    features: np.ndarray
    weights: np.ndarray
    bias: float

    def score(self, docs: DataFrame, text_col: str = "text") -> DataFrame:
        """Add a ``score`` column with the probability that each row is toxic, in one pass without a shuffle.

        The score depends only on the text, which is never truncated; a feature counts once however often it occurs.
        A null or empty text is scored from the bias alone. Duplicate rows are preserved, an existing ``score`` column
        is overwritten, and the input may be empty.
        """
        broadcast_model = docs.sparkSession.sparkContext.broadcast(
            (self.features, self.weights, self.bias)
        )

        @F.arrow_udf("double")
        def probability(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            features, weights, bias = broadcast_model.value
            feature_index = SortedHashIndex(features)
            for texts in batches:
                text_idx, feature_idx = _find_known_features(texts, feature_index)
                yield pa.array(
                    sigmoid(
                        bias + np.bincount(text_idx, weights[feature_idx], len(texts))
                    )
                )

        return unnest_columns(
            nest_columns(docs, score=probability(text_or_empty(text_col))),
            {"score": F.col("score")},
        )

    def drop_toxic(
        self, docs: DataFrame, threshold: float = 0.5, text_col: str = "text"
    ) -> DataFrame:
        """Return the rows that score below ``threshold``, with only their original columns."""
        return unnest_columns(
            self.score(nest_columns(docs, text=F.col(text_col))).filter(
                F.col("score") < threshold
            )
        )

    def save(self, spark: SparkSession, path: str) -> None:
        """Write the model as a ``(feature, weight)`` Parquet table. The bias is the row with a null feature."""
        features = pa.concat_arrays(
            [pa.array(self.features.view(np.int64)), pa.nulls(1, pa.int64())]
        )
        table = pa.table(
            {"feature": features, "weight": np.append(self.weights, self.bias)}
        )
        spark.createDataFrame(table).write.parquet(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> ToxicityModel:
        table = spark.read.parquet(path).toArrow().sort_by("feature")
        features = table["feature"][:-1].to_numpy().view(np.uint64)
        weights = table["weight"].to_numpy()
        order = np.argsort(features)
        return cls(features[order], weights[order], float(weights[-1]))


@dataclass(frozen=True)
class ToxicityTrainer:
    """Trains on a hash-based sample of distinct labelled texts, capped by ``max_rows`` and ``max_bytes``.

    Features are hashed into 2**32 coordinates. A feature's value is its absolute log-count ratio (Wang and Manning,
    2012), so that L1 regularization keeps rare but predictive words. The sample is partitioned into shards of about
    ``shard_bytes``. For feature selection, each shard independently runs ``open_epochs`` of FTRL on all its features,
    and a feature is kept if it has a nonzero weight in any shard. In each subsequent epoch, every shard runs FTRL from
    a shared state, and the resulting states are averaged. The model does not depend on the cluster or on row order.
    """

    max_rows: int = 50_000
    max_labels: int = 200_000
    max_bytes: int = 1 << 30
    open_epochs: int = 2
    epochs: int = 4
    shard_bytes: int = 16 << 20
    ftrl: FtrlOptimizer = FtrlOptimizer()

    def fit(
        self, labelled: DataFrame, label_col: str = "toxic", text_col: str = "text"
    ) -> ToxicityModel:
        """Fit a model on texts labelled 0 or 1. Rows with a null label are ignored, and null text is treated as empty.

        Rows with identical text are deduplicated into one example with the majority label; ties count as toxic. With no
        examples or only one class, the model returns a constant score, which is below 0.5 unless all were toxic.
        """
        sample = self._sample(
            labelled.select(
                text_or_empty(text_col).alias("text"), F.col(label_col).alias("label")
            )
        )
        n_toxic = sample.rows.filter("label").count()
        prior = math.log((n_toxic + 0.5) / (sample.n_rows - n_toxic + 1))
        if n_toxic in (0, sample.n_rows):
            discard(sample)
            return ToxicityModel(np.empty(0, np.uint64), np.empty(0), prior)
        n_shards = math.ceil(sample.n_bytes / self.shard_bytes)
        sharded = sample.rows.withColumn(
            "shard", F.pmod("digest", F.lit(n_shards)).cast("int")
        )
        sharded = sharded.repartitionById(n_shards, "shard")
        features = self._support(sharded)
        shards = store(_encode_shards(sharded, features), "examples")
        values = _log_count_ratios(
            _sum_over_shards(shards, partial(_class_counts, n_features=len(features)))
        )
        state = np.zeros((2, len(values)))
        for _ in range(self.epochs):
            state = self._epoch(shards, state, values)
        discard(sample, shards)
        weights = self.ftrl.weights(*state) * values
        nonzero_idx = np.flatnonzero(weights[:-1])
        return ToxicityModel(
            features[nonzero_idx], weights[nonzero_idx], float(weights[-1])
        )

    def fit_by_id(
        self,
        docs: DataFrame,
        labels: DataFrame,
        id_col: str = "doc_id",
        label_col: str = "toxic",
        text_col: str = "text",
    ) -> ToxicityModel:
        """Like ``fit``, but with the labels in a separate table, joined on ``id_col``.

        At most ``max_labels`` ids are sampled by hash before the join, so the labels can be broadcast however many
        there are, and the corpus is scanned but not shuffled. An id with conflicting labels counts as toxic. Null ids,
        null labels and ids present in only one of the tables are ignored.
        """
        id_labels = labels.select(
            F.col(id_col).alias("id"), F.col(label_col).alias("label")
        ).dropna()
        id_labels = store(
            id_labels.groupBy("id").agg(F.max("label").alias("label")), "labels"
        )
        sampled = store(
            sample_by_lowest_hash(
                id_labels.rows, F.xxhash64("id"), self.max_labels, id_labels.n_rows
            ),
            "drawn-labels",
        )
        texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
        model = self.fit(join_table(texts, sampled, "id"), "label")
        discard(id_labels, sampled)
        return model

    def _sample(self, labelled: DataFrame) -> MaterializedTable:
        hashed = labelled.filter("label IS NOT NULL").withColumn(
            "digest", F.xxhash64("text")
        )
        votes = hashed.groupBy("digest").agg(
            F.expr("avg(int(label)) >= 0.5 label"), F.expr("max(octet_length(text)) n")
        )
        votes = store(votes, "votes")
        candidates = sample_by_lowest_hash(
            votes.rows, F.col("digest"), self.max_rows, votes.n_rows
        )
        candidates = candidates.withColumn(
            "before", F.sum("n").over(Window.orderBy("digest")) - F.col("n")
        )
        selected = store(
            candidates.filter(F.col("before") < self.max_bytes).select(
                "digest", "label"
            ),
            "chosen",
        )
        sample = store(
            join_table(hashed.drop("label"), selected, "digest").distinct(), "sample"
        )
        discard(votes, selected)
        return sample

    def _support(self, sharded: DataFrame) -> np.ndarray:
        """Return the sorted features that have a nonzero weight in any shard.

        If there are more than ``_MAX_WEIGHTS``, the weakest are dropped, which effectively raises the L1 penalty.
        """

        def select_shard_features(shard: pa.Table) -> pa.Table:
            shard = shard.sort_by("digest")
            features, active_indices = _build_feature_index(
                shard["text"].combine_chunks()
            )
            examples = list(
                zip(active_indices, shard["label"].to_pylist(), strict=True)
            )
            values = _log_count_ratios(_class_counts(examples, len(features)))
            z, n = np.zeros((2, len(values)), np.float32)
            self.ftrl.learn(z, n, values, examples * self.open_epochs)
            nonzero_idx = np.flatnonzero(np.abs(z[:-1]) > self.ftrl.l1)
            return pa.table(
                {
                    "feature": features[nonzero_idx].view(np.int64),
                    "pull": np.abs(z[nonzero_idx]),
                }
            )

        shard_features = sharded.groupBy("shard").applyInArrow(
            select_shard_features, "feature bigint, pull float"
        )
        support = store(
            shard_features.groupBy("feature").agg(F.max("pull").alias("pull")),
            "support",
        )
        selected = support.rows
        if support.n_rows > _MAX_WEIGHTS:
            log.warning(
                "L1 leaves %d weights, too many to broadcast; the weakest go too",
                support.n_rows,
            )
            selected = selected.orderBy(F.desc("pull"), "feature").limit(_MAX_WEIGHTS)
        features = np.sort(
            selected.select("feature").toArrow()["feature"].to_numpy().view(np.uint64)
        )
        discard(support)
        return features

    def _epoch(
        self, shards: MaterializedTable, state: np.ndarray, values: np.ndarray
    ) -> np.ndarray:
        broadcast_state = shards.rows.sparkSession.sparkContext.broadcast(
            np.vstack([state, values])
        )

        def train_shard(examples: Examples) -> np.ndarray:
            local_state = broadcast_state.value.copy()
            self.ftrl.learn(*local_state, examples)
            return local_state[:2]

        mean_state = _sum_over_shards(shards, train_shard) / shards.n_rows
        broadcast_state.destroy()
        return mean_state


def _class_counts(examples: Examples, n_features: int) -> np.ndarray:
    """Count the clean and toxic texts that contain each feature. The last column is the bias, present in every text."""
    counts = np.zeros((2, n_features + 1), np.float32)
    for active, label in examples:
        counts[int(label), active] += 1
    return counts


def _log_count_ratios(counts: np.ndarray) -> np.ndarray:
    n_texts = np.maximum(counts[:, -1:], 1)
    clean, toxic = (
        counts[:, :-1] + _SMOOTHING_PSEUDOCOUNT * n_texts / n_texts.sum()
    ) / n_texts
    return np.append(np.abs(np.log(toxic / clean)), _BIAS_VALUE)


def _sum_over_shards(
    shards: MaterializedTable, shard_fn: Callable[[Examples], np.ndarray]
) -> np.ndarray:
    """Apply ``shard_fn`` to each shard and sum the resulting ``(2, n_coordinates)`` arrays in a deterministic order.

    The results are shuffled and summed in small slices, so no process holds the full results of all shards.
    """

    def map_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for shard in (row for batch in batches for row in batch.to_pylist()):
            active_indices = (
                np.frombuffer(buffer, np.int32).astype(np.intp)
                for buffer in shard["examples"]
            )
            result = (
                shard_fn(zip(active_indices, shard["labels"], strict=True))
                .astype(np.float32)
                .ravel()
            )
            for start in range(0, len(result), _SLICE_VALUES):
                part = result[start : start + _SLICE_VALUES].tobytes()
                yield pa.record_batch(
                    {"start": [start], "shard": [shard["shard"]], "part": [part]}
                )

    def sum_slices(parts: pa.Table) -> pa.Table:
        total = sum(
            np.frombuffer(part, np.float32).astype(float)
            for part in parts.sort_by("shard")["part"].to_pylist()
        )
        return pa.table({"start": parts["start"][:1], "total": [total.tobytes()]})

    slices = shards.rows.mapInArrow(
        map_shards, "start bigint, shard bigint, part binary"
    )
    totals = sorted(
        slices.groupBy("start")
        .applyInArrow(sum_slices, "start bigint, total binary")
        .collect()
    )
    return np.concatenate([np.frombuffer(row.total) for row in totals]).reshape(2, -1)


def _extract_features(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each feature type, yield the text index and feature hash of every occurrence."""
    words = TokenizedTexts.folded(texts)
    yield words.text_no, words.hashes & _COORDINATE_MASK
    for distance in _PAIR_DISTANCES:
        starts = words.run_starts(distance + 1)
        pair_hashes = mix64(
            words.hashes[starts] * (2 * distance + 1) + words.hashes[starts + distance]
        )
        yield words.text_no[starts], pair_hashes & _COORDINATE_MASK


def _build_feature_index(texts: pa.Array) -> tuple[np.ndarray, list[np.ndarray]]:
    """Return the distinct features of ``texts`` and, for each text, its feature indices followed by the bias index."""
    occurrences = (
        (idx + chunk.start, hashes)
        for chunk in text_chunks(texts)
        for idx, hashes in _extract_features(texts[chunk])
    )
    pairs = distinct(
        np.concatenate(
            [hashes | text_idx.view(np.uint64) for text_idx, hashes in occurrences]
        )
    )
    text_idx = pairs.astype(np.uint32)
    pairs = pairs & _COORDINATE_MASK
    is_new = np.diff(pairs, prepend=np.uint64(1)) != 0
    feature_idx = (np.cumsum(is_new, dtype=np.int32) - 1)[
        np.argsort(text_idx, kind="stable")
    ]
    features = pairs[is_new]
    ends = np.cumsum(np.bincount(text_idx, minlength=len(texts)))
    return features, [
        np.append(active, np.int32(len(features)))
        for active in np.split(feature_idx, ends[:-1])
    ]


def _find_known_features(
    texts: pa.Array, feature_index: SortedHashIndex
) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (text index, feature index) pairs for features in ``feature_index``, ordered by text."""
    pairs = []
    for chunk in text_chunks(texts):
        hits = (
            (text_idx, *feature_index.find(hashes))
            for text_idx, hashes in _extract_features(texts[chunk])
        )
        pairs.append(
            distinct(
                np.concatenate(
                    [
                        (text_idx[pos] + chunk.start) << 32 | idx
                        for text_idx, pos, idx in hits
                    ]
                )
            )
        )
    feature_idx, text_idx = (
        np.concatenate(pairs).astype("<i8", copy=False).view("<i4").reshape(-1, 2).T
    )
    return text_idx, feature_idx


def _encode_shards(sharded: DataFrame, features: np.ndarray) -> DataFrame:
    """Encode each shard as one row, so epochs don't shuffle the examples. Each example ends with the bias index."""
    broadcast_features = sharded.sparkSession.sparkContext.broadcast(features)

    def encode_shard(shard: pa.Table) -> pa.Table:
        shard = shard.sort_by("digest")
        text_idx, feature_idx = _find_known_features(
            shard["text"].combine_chunks(), SortedHashIndex(broadcast_features.value)
        )
        bias = np.int32(len(broadcast_features.value)).tobytes()
        examples = [
            active.tobytes() + bias
            for active in np.split(
                feature_idx, np.searchsorted(text_idx, range(1, len(shard)))
            )
        ]
        row = {
            "shard": shard["shard"][0].as_py(),
            "examples": examples,
            "labels": shard["label"].to_pylist(),
        }
        return pa.Table.from_pylist([row])

    return sharded.groupBy("shard").applyInArrow(
        encode_shard, "shard bigint, examples array<binary>, labels array<boolean>"
    )
