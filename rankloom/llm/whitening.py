"""PCA whitening: project embeddings onto uncorrelated principal components with unit variance.

The covariance is accumulated in exact integer arithmetic, so it is independent of partitioning and stays
numerically stable for vectors far from the origin.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rankloom.functions.arrow import to_list_array, to_matrix
from rankloom.functions.vectors import is_valid_vector
from rankloom.llm.bit_planes import scatter_matrix
from rankloom.llm.columns import unnest_columns, nest_columns

_BLOCK_ROWS = 8192
_MAX_QUANTIZED_VALUE = 1 << 60
# Per-task totals can overflow 64 bits, so they are split into limbs that Spark sums as decimals.
_LIMB_BITS, _LIMBS = 60, ("low", "middle", "high")


@dataclass(frozen=True)
class Quantizer:
    """Quantize each element ``c`` to ``floor(scale * c) + offset``, clamping the product to ``[-2**60, 2**60]``."""

    scale: float = 4096.0
    offset: int = 0

    def __call__(self, vector: Column) -> Column:
        def quantize(element: Column) -> Column:
            floored = F.floor(element * float(self.scale))
            return (
                F.greatest(
                    F.least(floored, F.lit(_MAX_QUANTIZED_VALUE)),
                    F.lit(-_MAX_QUANTIZED_VALUE),
                )
                + self.offset
            )

        return F.transform(vector, quantize)


@dataclass(frozen=True)
class WhiteningModel:
    """A whitening transform fitted on ``n`` quantized vectors.

    Attributes:
        sums: the exact sum of each dimension.
        components: unit eigenvectors of the covariance matrix, one per row, in descending order of eigenvalue.
        variances: the corresponding eigenvalues.
        total_variance: the trace of the covariance matrix.
    """

    quantizer: Quantizer
    n: int
    sums: tuple[int, ...]
    components: np.ndarray
    variances: np.ndarray
    total_variance: float

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        n_components: int,
        quantizer: Quantizer = Quantizer(),
        vector_col: str = "embedding",
    ) -> WhiteningModel:
        """Fit on all rows using the population covariance (divisor ``n``). Only aggregates are collected to the driver.

        Vectors that are null, empty or contain a null or non-finite element are ignored, as are those whose length
        is not the most common one (ties go to the longer). Zero vectors and duplicate rows are included.
        Zero-variance directions are dropped, so fewer than two vectors yield no components.
        Each component's largest-magnitude element is positive; the basis for repeated eigenvalues is arbitrary.
        """
        if n_components < 1:
            raise ValueError("n_components must be at least 1")
        dimensions = _most_common_length(df, vector_col)
        moments = _aggregate_scatter_matrix(
            _quantize_vectors(df, vector_col, dimensions, quantizer).select("x"),
            dimensions,
        )
        n, sums = moments[0, 0], moments[0, 1:]
        scaled_cov = n * moments[1:, 1:] - np.outer(sums, sums)
        divisor = max(n, 1) ** 2
        variances, eigenvectors = np.linalg.eigh((scaled_cov / divisor).astype(float))
        tolerance = variances[-1] * dimensions * np.finfo(float).eps
        top_idx = np.flatnonzero(variances > tolerance)[::-1][:n_components]
        components = eigenvectors.T[top_idx]
        components *= np.sign(
            components[np.arange(len(top_idx)), np.abs(components).argmax(axis=1), None]
        )
        return cls(
            quantizer,
            n,
            tuple(sums),
            components,
            variances[top_idx],
            scaled_cov.trace() / divisor,
        )

    @property
    def explained(self) -> list[float]:
        """The explained variance ratio of each component."""
        return [variance / self.total_variance for variance in self.variances.tolist()]

    def apply(self, df: DataFrame, vector_col: str = "embedding") -> DataFrame:
        """Add ``whitened`` and ``deviation`` columns, dropping rows whose vectors ``fit`` would ignore.

        ``deviation`` is the squared distance from the mean, times ``n**2``: an exact integer for ranking outliers,
        or null on 64-bit overflow. Existing columns with these names are overwritten.
        """
        dimensions, n = len(self.sums), max(self.n, 1)
        # Subtract the mean's integer part in integer arithmetic to preserve precision for vectors far from the origin.
        mean_floor, remainder = np.array([divmod(total, n) for total in self.sums]).T
        projection = self.components.T / np.sqrt(self.variances)

        @F.arrow_udf("array<double>")
        def whiten(x: pa.Array) -> pa.Array:
            return to_list_array(
                (to_matrix(x, dimensions) - mean_floor - remainder / n) @ projection
            )

        sums = F.array(*(F.lit(str(total)).try_cast("long") for total in self.sums))
        diffs = F.zip_with(
            "x",
            sums,
            lambda x, total: F.try_subtract(F.try_multiply(x, F.lit(n)), total),
        )
        squared_diffs = F.transform(diffs, lambda diff: F.try_multiply(diff, diff))
        deviation = F.aggregate(squared_diffs, F.lit(0).cast("long"), F.try_add)
        quantized_df = _quantize_vectors(df, vector_col, dimensions, self.quantizer)
        return unnest_columns(
            quantized_df, {"whitened": whiten("x"), "deviation": deviation}
        )

    def identity_error(self, whitened_df: DataFrame) -> float:
        """Return the max absolute difference between the covariance of ``apply`` output and identity; 0 if empty."""
        n_components = len(self.variances)
        if not n_components:
            return 0.0

        def compute_partial_moments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            total = np.zeros((n_components + 1, n_components + 1))
            for batch in batches:
                augmented = np.column_stack(
                    [np.ones(len(batch)), to_matrix(batch["whitened"], n_components)]
                )
                total += augmented.T @ augmented
            yield pa.record_batch(
                {"cell": np.arange(total.size), "value": total.ravel()}
            )

        partials_df = whitened_df.select("whitened").mapInArrow(
            compute_partial_moments, "cell bigint, value double"
        )
        totals = np.zeros((n_components + 1, n_components + 1))
        for cell, value in partials_df.groupBy("cell").sum("value").collect():
            totals.flat[cell] = value
        if not (n := totals[0, 0]):
            return 0.0
        mean = totals[0, 1:] / n
        return float(
            np.abs(
                totals[1:, 1:] / n - np.outer(mean, mean) - np.eye(n_components)
            ).max()
        )


def _most_common_length(df: DataFrame, vector_col: str) -> int:
    vectors_df = df.select(F.col(vector_col).cast("array<double>").alias("vector"))
    finite_df = vectors_df.filter(
        "size(vector) > 0 AND forall(vector, entry -> abs(entry) < double('inf'))"
    )
    length_counts_df = finite_df.groupBy(F.size("vector").alias("length")).count()
    return (
        length_counts_df.selectExpr("max(struct(count, length)).length").collect()[0][0]
        or 1
    )


def _quantize_vectors(
    df: DataFrame, vector_col: str, dimensions: int, quantizer: Quantizer
) -> DataFrame:
    valid_df = nest_columns(df, vector=F.col(vector_col).cast("array<double>")).filter(
        is_valid_vector("vector", dimensions)
    )
    return valid_df.select("row", quantizer(F.col("vector")).alias("x"))


def _aggregate_scatter_matrix(quantized_df: DataFrame, dimensions: int) -> np.ndarray:
    """Compute the ``scatter_matrix`` of all vectors by summing the upper triangles of the per-partition matrices."""
    triu_idx = np.triu_indices(dimensions + 1)

    def compute_partial_scatter(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        total = np.zeros((dimensions + 1,) * 2, object)
        for batch in batches:
            for start in range(0, len(batch), _BLOCK_ROWS):
                total += scatter_matrix(
                    to_matrix(batch["x"][start : start + _BLOCK_ROWS], dimensions)
                )
        if total[0, 0]:
            cells = total[np.triu_indices(dimensions + 1)]
            mask = (1 << _LIMB_BITS) - 1
            limbs = cells & mask, cells >> _LIMB_BITS & mask, cells >> 2 * _LIMB_BITS
            yield pa.record_batch(
                [np.arange(len(cells)), *np.array(limbs, np.int64)], ["cell", *_LIMBS]
            )

    partials_df = quantized_df.mapInArrow(
        compute_partial_scatter,
        ", ".join(f"{name} bigint" for name in ("cell", *_LIMBS)),
    )
    totals_df = partials_df.groupBy("cell").agg(
        *(F.sum(F.col(name).cast("decimal(28)")) for name in _LIMBS)
    )
    moments = np.zeros((dimensions + 1,) * 2, object)
    for cell, *limbs in totals_df.collect():
        row, column = triu_idx[0][cell], triu_idx[1][cell]
        moments[row, column] = moments[column, row] = sum(
            int(limb) << i * _LIMB_BITS for i, limb in enumerate(limbs)
        )
    return moments
