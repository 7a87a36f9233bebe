"""Pack documents into training sequences in Hilbert curve order, so that adjacent documents are similar."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from rankloom.llm.columns import text_or_empty
from rankloom.llm.hilbert import hilbert_keys
from rankloom.llm.tables import MaterializedTable, join_table, discard, store
from rankloom.llm.tokens import WordEncoder, flatten_token_ids
from rankloom.llm.words import array_from_buffers, mix64, text_chunks
from rankloom.settings import ResourceLimits

# Larger batches contain more repeated words; this size keeps a Python worker within a few hundred megabytes.
_ENCODE_BATCH_BYTES = 32 << 20
_OUTPUT_BATCH_BYTES = 1 << 20


@dataclass(frozen=True)
class CurveProjection:
    """Hashes a document's token ids into ``n_buckets`` counts and randomly projects them onto a low-dimensional grid."""

    dimensions: int = 6
    bits: int = 10
    n_buckets: int = 1024
    seed: int = 0

    def __post_init__(self) -> None:
        if min(self.dimensions, self.bits) < 1 or self.dimensions * self.bits > 63:
            raise ValueError("dimensions times bits must be between 1 and 63")

    def keys(self, ids: np.ndarray, offsets: np.ndarray) -> np.ndarray:
        """Return the Hilbert key of each document; consecutive ``offsets`` delimit a document's token ids."""
        buckets = (
            mix64(np.arange(int(ids.max(initial=0)) + 1, dtype=np.uint64))
            % self.n_buckets
        ).astype(np.intp)
        projection = np.random.RandomState(self.seed).standard_normal(
            (self.n_buckets, self.dimensions)
        )
        points = np.zeros((len(offsets) - 1, self.dimensions))
        for point, tokens in zip(points, np.split(ids, offsets[1:-1]), strict=True):
            # Square roots of the relative frequencies form a unit vector and keep frequent tokens from dominating.
            point += (
                np.sqrt(
                    np.bincount(buckets.take(tokens), minlength=self.n_buckets)
                    / max(len(tokens), 1)
                )
                @ projection
            )
        cells = (np.tanh(points / 2) + 1) / 2 * (2**self.bits - 1)
        return hilbert_keys(cells.round(), self.bits)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    end_id: int,
    sequence_length: int = 2048,
    curve: CurveProjection = CurveProjection(),
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Concatenate documents in curve order and split them into sequences, returning one row per document segment.

    A segment has ``doc_id``, ``start`` and ``length`` within its document's ``doc_tokens`` tokens, ``sequence_id``
    and ``offset`` in the sequence, ``curve_key``, and ``ids`` as little-endian 32-bit integers. All sequences but
    the last are full, and the result doesn't depend on the partitioning. ``tokenizer_file`` is a definition for
    the ``tokenizers`` library, and is read on the driver.

    Every document ends with ``end_id``; a null or empty text yields only that token. Long texts span as many
    sequences as needed. Ties on the curve key are broken by id, nulls first, then by a hash of the token ids. Null
    ids are kept, and duplicate rows are each packed. Other columns are ignored, and empty input gives empty output.
    """
    if sequence_length < 1:
        raise ValueError("sequence_length must be at least 1")
    texts = docs.select(
        F.col(id_col).cast("long").alias("doc_id"),
        text_or_empty(text_col).alias("text"),
    )
    encoded = _encode_documents(texts, tokenizer_file, end_id, curve)
    # Materialize the row ids so that they stay stable across later retries.
    encoded = store(
        encoded.withColumns(
            {"digest": F.xxhash64("ids"), "row": F.monotonically_increasing_id()}
        ),
        "ids",
    )
    positioned = join_table(encoded.rows, _compute_token_offsets(encoded), "row")
    sequence_ids = F.expr(
        f"sequence(position div {sequence_length}, (position + doc_tokens - 1) div {sequence_length})"
    )
    sequence_start = F.col("sequence_id") * sequence_length - F.col("position")
    return (
        positioned.withColumn("sequence_id", F.explode(sequence_ids))
        .withColumn("start", F.greatest(sequence_start, F.lit(0)))
        .withColumn(
            "length",
            F.least(sequence_start + sequence_length, "doc_tokens") - F.col("start"),
        )
        .withColumn("offset", F.col("start") - sequence_start)
        .withColumn(
            "ids", F.expr("substring(ids, int(4 * start + 1), int(4 * length))")
        )
        .select(
            "doc_id",
            "start",
            "length",
            "doc_tokens",
            "sequence_id",
            "offset",
            "curve_key",
            "ids",
        )
    )


def assemble_sequences(
    segments: DataFrame, pad_id: int, sequence_length: int = 2048
) -> DataFrame:
    """Return one row per sequence: ``ids``, ``n_tokens`` before padding, and its segments' ``doc_ids`` and ``offsets``.

    A short sequence is padded to ``sequence_length`` unless its length is a power of two. ``segments`` is the output
    of ``pack_documents``, in which only document ids can be null and segments never overlap. Null ids are preserved,
    a long text spans several sequences, other columns are ignored, and empty input gives empty output.
    """
    n_padding = F.when(F.bit_count("n_tokens") == 1, 0).otherwise(
        sequence_length - F.col("n_tokens")
    )
    padding = F.repeat(F.lit(pad_id.to_bytes(4, "little").hex()), n_padding.cast("int"))
    sorted_segments = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    grouped = segments.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"), sorted_segments.alias("all")
    )
    return grouped.select(
        "sequence_id",
        F.concat(
            F.aggregate("all.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)),
            F.unhex(padding),
        ).alias("ids"),
        "n_tokens",
        F.col("all.doc_id").alias("doc_ids"),
        F.col("all.offset").alias("offsets"),
    )


def _encode_documents(
    texts: DataFrame, tokenizer_file: str, end_id: int, curve: CurveProjection
) -> DataFrame:
    encoder = WordEncoder(tokenizer_file)

    def build_batch(doc_ids: pa.Array, encoded: pa.ListArray) -> pa.RecordBatch:
        ids, offsets = flatten_token_ids(encoded)
        terminated_ids = np.insert(ids, offsets[1:], end_id)
        bounds = offsets + np.arange(len(offsets))
        id_bytes = array_from_buffers(
            terminated_ids.view(np.uint8), 4 * bounds, pa.binary()
        )
        columns = [doc_ids, curve.keys(ids, offsets), np.diff(bounds), id_bytes]
        return pa.record_batch(columns, ["doc_id", "curve_key", "doc_tokens", "ids"])

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for docs in (
            batch[chunk]
            for batch in batches
            for chunk in text_chunks(batch["text"], _ENCODE_BATCH_BYTES)
        ):
            encoded = encoder.encode(docs["text"])
            yield from (
                build_batch(docs["doc_id"][chunk], encoded[chunk])
                for chunk in text_chunks(docs["text"], _OUTPUT_BATCH_BYTES)
            )

    return texts.mapInArrow(
        encode, "doc_id bigint, curve_key bigint, doc_tokens bigint, ids binary"
    )


def _compute_token_offsets(encoded: MaterializedTable) -> MaterializedTable:
    """Return ``(row, position)``, each document's global token offset. Only the keys are sorted, not the token ids."""
    sort_cols = ["curve_key", "doc_id", "digest", "row"]
    n_partitions = ResourceLimits.of(encoded.rows.sparkSession).tasks_for(
        encoded.n_rows
    )
    partitioned = encoded.rows.drop("ids").repartitionByRange(n_partitions, *sort_cols)
    partitioned = store(
        partitioned.withColumn("range", F.spark_partition_id()), "ranges"
    )

    preceding = Window.rowsBetween(Window.unboundedPreceding, -1)
    token_sum = F.sum("doc_tokens")
    totals = partitioned.rows.groupBy("range").agg(token_sum.alias("doc_tokens"))
    base_offsets = store(
        totals.select(
            "range",
            F.zeroifnull(token_sum.over(preceding.orderBy("range"))).alias("base"),
        ),
        "bases",
    )
    position = F.col("base") + F.zeroifnull(
        token_sum.over(preceding.partitionBy("range").orderBy(*sort_cols))
    )
    positions = store(
        join_table(partitioned.rows, base_offsets, "range").select(
            "row", position.alias("position")
        ),
        "positions",
    )
    discard(partitioned, base_offsets)
    return positions
