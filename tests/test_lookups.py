"""Test that looking up a few ids in a large model avoids a full scan."""

import numpy as np
import pytest

from rankloom import model as model_module
from rankloom.model import FactorModel
from rankloom.operators.scoring import score
from rankloom.settings import BUCKET_BYTES
from rankloom.sources.folders import freeze
from rankloom.sources.tables import SCHEMAS, create_small_dataframe
from rankloom.streaming.monitoring import DailyError
from rankloom.training.factorize import Settings, factorize
from tests.plans import count_scanned_files
from tests.samples import START, make_factor_model, make_ratings_df

# At 40 bytes per vector and 2000 bytes per bucket, user vectors span 40 files and item vectors span 4.
VECTORS = {
    (side, key): [key, 1.0]
    for side, n in (("user", 2000), ("item", 200))
    for key in range(-1, n - 1)
}
BATCH = [
    (0, 5, 7, 1.0),
    (1, -1, 7, 2.0),
    (2, 5, 9, 3.0),
    (3, None, 7, 4.0),
    (4, 10**12, 7, 5.0),
]
EXPECTED_PREDICTIONS = [36, -6, 46, None, None]


@pytest.fixture(autouse=True)
def small_buckets(spark, set_limits):
    set_limits(task_rows=1000, broadcast_bytes=4000)
    spark.conf.set(BUCKET_BYTES, 2000)
    yield
    spark.conf.unset(BUCKET_BYTES)


@pytest.fixture
def opened(monkeypatch):
    """Record the number of files scanned by each ``FactorModel.narrowed_to`` lookup."""
    file_counts = []

    def freeze_spy(df):
        file_counts.append(count_scanned_files(df))
        return freeze(df)

    monkeypatch.setattr(model_module, "freeze", freeze_spy)
    return file_counts


def collect_predictions(batch_df, model):
    return [
        row.prediction
        for row in score(batch_df, model, on_missing="null")
        .orderBy("rating_id")
        .collect()
    ]


def test_small_batch_scans_few_files_of_large_model(spark, tmp_path, opened):
    make_factor_model(spark, VECTORS).save_indexed(str(tmp_path / "model"))
    model = FactorModel.load(spark, str(tmp_path / "model"))
    batch_df = make_ratings_df(spark, BATCH)
    assert (
        collect_predictions(batch_df, model.narrowed_to(batch_df))
        == collect_predictions(batch_df, model)
        == EXPECTED_PREDICTIONS
    )
    assert model.narrowed_to(batch_df.limit(0)).vectors.isEmpty()
    assert (
        count_scanned_files(model.vectors) == 44
        and 0 < opened[0] <= 5
        and opened[1] == 0
    )
    assert spark.read.parquet(str(tmp_path / "model" / "side=item")).columns == [
        "id",
        "features",
    ]
    assert model.for_lookups() is model


def test_streaming_job_indexes_large_model_once(spark, tmp_path, opened):
    job = DailyError(spark, str(tmp_path), make_factor_model(spark, VECTORS))
    batch_df = create_small_dataframe(
        spark, [(*row, START, START) for row in BATCH[:3]], SCHEMAS["rating_events"]
    )
    job.versions.publish(job.changes(batch_df, job.folder))
    assert job.read().first().mse == pytest.approx(np.mean([35**2, 8**2, 43**2]))
    assert count_scanned_files(job.model.vectors) == 44 and 0 < opened[0] <= 4


def test_training_saves_large_model_with_index(spark, tmp_path):
    ratings_df = make_ratings_df(spark, [(n, n, n % 3, 1.0) for n in range(200)])
    large_result = factorize(
        ratings_df, str(tmp_path / "large"), Settings(rank=2, epochs=0)
    )
    assert large_result.model.index and sorted(
        large_result.model.vectors.collect()
    ) == sorted(large_result.start.vectors.collect())
    assert (
        factorize(
            ratings_df.limit(5), str(tmp_path / "small"), Settings(rank=2, epochs=0)
        ).model.index
        is None
    )
