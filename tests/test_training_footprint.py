"""Tests for peak disk usage and task memory during training."""

import time
import tracemalloc
from pathlib import Path

import numpy as np
import pyarrow as pa

from rankloom.functions.arrow import to_list_array
from rankloom.training.matrix import RatingMatrix
from rankloom.training.tile_data import Tile, pack_batches
from tests.samples import make_ratings_df, make_skewed_problem


def test_shuffle_files_are_cleaned_up_after_step_is_written(spark):
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    with RatingMatrix(
        make_ratings_df(spark, make_skewed_problem(100, 20, 10)[0])
    ) as matrix:
        files_before = list_shuffle_files()
        matrix.table(matrix.ratings.repartition(3, "user_id"))
        deadline = time.monotonic() + 10
        while list_shuffle_files() - files_before and time.monotonic() < deadline:
            time.sleep(0.1)
        assert not list_shuffle_files() - files_before


def test_tile_to_state_does_not_copy_vectors():
    ids = np.arange(5000)
    vectors = np.random.default_rng(0).random((5000, 60))
    common_values = {
        "slot": 0,
        "side": "user",
        "uses": [0],
        "shared": False,
        "keep": True,
        "step": None,
    }
    columns = {
        name: pa.array([value] * len(ids)) for name, value in common_values.items()
    }
    columns |= {
        "id": ids,
        "members": to_list_array(ids[:, None]),
        "features": to_list_array(vectors),
    }
    tile = Tile([pa.record_batch(columns)], 60)
    baseline_bytes = pa.total_allocated_bytes()
    users, items = tile.to_state()
    assert pa.total_allocated_bytes() - baseline_bytes < vectors.nbytes / 10
    assert users["features"].to_pylist() == vectors.tolist() and not len(items)


def measure_peak_memory(func):
    tracemalloc.start()
    try:
        return func(), tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()


def test_ratings_are_packed_one_slice_at_a_time():
    indices = np.arange(1000)
    zeros = np.zeros(1000, np.int32)
    key_columns = {
        "tile": zeros,
        "step": (indices // 100).astype(np.int32),
        "slice": zeros,
    }
    ratings = pa.table(
        key_columns
        | {
            "user_id": indices % 7,
            "item_id": indices % 3,
            "rating": indices / 2,
            "fold": zeros,
        }
    )
    batches = iter(ratings.append_column("rating_id", [-indices]).to_batches(40))
    (first_slice,) = next(pack_batches(batches)).to_pylist()
    assert first_slice["ratings"] == [i / 2 for i in range(99, -1, -1)]
    assert [first_slice["user_ids"][row] for row in first_slice["user_rows"]] == [
        i % 7 for i in range(99, -1, -1)
    ]
    assert sum(map(len, batches)) == 880
