from __future__ import annotations

import math

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import array_shapes, arrays

from rankloom.llm import queries
from rankloom.llm.bit_planes import scatter_matrix
from rankloom.llm.whitening import Quantizer, WhiteningModel
from tests.llm import corpus

VECTORS_SCHEMA = "vec_id bigint, embedding array<double>"


@settings(deadline=None, max_examples=40)
@given(
    arrays(
        np.int64,
        array_shapes(min_dims=2, max_dims=2, max_side=5),
        elements=st.integers(-(2**61), 2**61),
    )
)
def test_bit_plane_scatter_matrix_is_exact(values):
    values = np.vstack([values] * 27)
    with_ones = np.column_stack([np.ones(len(values), int), values]).astype(object)
    assert (scatter_matrix(values) == with_ones.T @ with_ones).all()


def test_job_matches_numpy_eigendecomposition(spark, small_dir):
    ids, vectors = zip(
        *sorted(corpus.read(small_dir, "embeddings", "vec_id", "embedding")),
        strict=True,
    )
    x = np.floor(64 * np.array(vectors)).astype(int) + 1_000_000
    centred = x - x.mean(axis=0)
    variances, eigenvectors = (
        values[..., ::-1] for values in np.linalg.eigh(centred.T @ centred / len(x))
    )
    expected = centred @ eigenvectors[:, :32] / np.sqrt(variances[:32])

    result = (
        queries.whitened_embeddings(spark, small_dir)
        .orderBy("vec_id", "component")
        .toArrow()
    )
    actual = {
        name: result[name].to_numpy().reshape(len(x), 32)
        for name in result.column_names
    }
    assert (actual["vec_id"].T == ids).all() and (
        actual["component"] == range(1, 33)
    ).all()
    assert (actual["n"] == len(x)).all()
    assert (
        actual["deviation"].T == ((len(x) * x - x.sum(axis=0)) ** 2).sum(axis=1)
    ).all()
    np.testing.assert_allclose(
        actual["whitened"],
        expected * np.sign(expected[0] * actual["whitened"][0]),
        atol=1e-7,
    )
    np.testing.assert_allclose(actual["explained"][7], variances[:32] / variances.sum())
    assert actual["identity_error"].max() < 1e-12


def test_fit_is_invariant_to_partitioning_and_offset(spark):
    rows = list(
        enumerate(
            (
                np.random.default_rng(0).normal(size=(300, 6)) * [9, 7, 5, 3, 2, 1]
            ).tolist()
        )
    )
    baseline, shifted = (
        WhiteningModel.fit(
            corpus.table(spark, rows, VECTORS_SCHEMA, n_partitions),
            4,
            Quantizer(64, offset),
        )
        for n_partitions, offset in ((1, 0), (7, 10**15))
    )
    assert (baseline.components == shifted.components).all() and (
        baseline.variances == shifted.variances
    ).all()
    vectors_df = corpus.table(spark, rows, VECTORS_SCHEMA)
    assert sorted(baseline.apply(vectors_df).collect()) == sorted(
        shifted.apply(vectors_df).collect()
    )
    assert (
        baseline.identity_error(baseline.apply(vectors_df))
        < 1e-12
        < 0.1
        < baseline.identity_error(baseline.apply(vectors_df.limit(9)))
    )


def test_handles_edge_case_rows(spark):
    valid_vectors = [[1.0, 0, 5], [-1.0, 0, 5], [0.0, 1, 5], [0.0, -1, 5]]
    invalid_vectors = [
        None,
        [],
        [1.0],
        [1, None, 1],
        [1, math.nan, 1],
        [math.inf, 0, 0],
        [-math.inf, 0, 0],
    ]
    rows = [
        *enumerate(valid_vectors),
        *((None, vector) for vector in valid_vectors),
        *((9, vector) for vector in invalid_vectors),
    ]
    vectors_df = corpus.with_conflicting_columns(
        corpus.table(spark, rows, VECTORS_SCHEMA)
    ).selectExpr("*", "1 x", "1 whitened")
    model = WhiteningModel.fit(vectors_df, 32, Quantizer(scale=1))
    # The third dimension has zero variance, and the other two have equal variance.
    assert (model.n, model.sums, model.explained) == (8, (0, 0, 40), [0.5, 0.5])
    actual = model.apply(vectors_df).collect()
    assert [(row.x, row.deviation) for row in actual] == [
        (1, 64)
    ] * 8 and corpus.preserves_conflicting_columns(actual)
    np.testing.assert_allclose(
        np.cov([row.whitened for row in actual], rowvar=False, bias=True),
        np.eye(2),
        atol=1e-12,
    )


def test_handles_extreme_values_and_high_dimensional_vectors(spark):
    extreme_df = corpus.table(
        spark, [(0, [1e300, 0.0]), (1, [-1e300, 1.0])], VECTORS_SCHEMA
    )
    actual = (
        WhiteningModel.fit(extreme_df, 2).apply(extreme_df).orderBy("vec_id").collect()
    )
    assert [(row.deviation, row.whitened) for row in actual] == [
        (None, [pytest.approx(sign)]) for sign in (1, -1)
    ]
    high_dim_df = corpus.table(
        spark,
        enumerate(np.random.default_rng(0).normal(size=(5, 300)).tolist()),
        VECTORS_SCHEMA,
    )
    model = WhiteningModel.fit(high_dim_df, 32, Quantizer(scale=4))
    assert (
        len(model.variances) == 4
        and model.identity_error(model.apply(high_dim_df)) < 1e-9
    )


@pytest.mark.parametrize(
    "rows",
    [[], [(1, None)], [(1, [1.0, 2.0])] * 2],
    ids=["no rows", "no vectors", "one vector"],
)
def test_zero_variance_yields_no_components(spark, tmp_path, rows):
    corpus.table(spark, rows, VECTORS_SCHEMA).write.parquet(
        str(tmp_path / "embeddings.parquet")
    )
    assert queries.whitened_embeddings(spark, str(tmp_path)).collect() == []
