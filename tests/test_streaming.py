"""Tests that streaming jobs match batch results despite late data, duplicates and crashes."""

from datetime import timedelta
from math import nan
from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import StreamingQueryException

from rankloom.operators import joins
from rankloom.operators.sequences import adapt_users
from rankloom.sources.tables import SCHEMAS, create_small_dataframe, stream_table
from rankloom.sources.text import stream_lines
from rankloom.streaming.ingest import FileIngest, LiveRatings
from rankloom.streaming.learning import OnlineTraining, UserAdaptation
from rankloom.streaming.monitoring import DailyError, ItemGradients
from rankloom.streaming.serving import RequestFeedback, RequestScoring
from tests import brute
from tests.samples import START, make_factor_model, make_ratings_df, write_rows

VECTORS = {
    ("user", 1): [1.0, 0.0],
    ("user", 2): [1.0, 1.0],
    ("item", 1): [2.0, 1.0],
    ("item", 2): [0.0, 3.0],
}


class FileStreamSource:
    """File-based streaming source that writes one Parquet file per `deliver` call."""

    def __init__(self, spark, root: Path, table: str = "rating_events"):
        self.folder, self.table = root / table, table
        self.folder.mkdir()
        self.stream = stream_table(spark, str(self.folder), table)

    def deliver(self, *rows: tuple):
        write_rows(
            self.folder / f"{len(list(self.folder.iterdir()))}.parquet",
            self.table,
            list(rows),
        )
        return self.stream


def timestamp_at(hours: float | None):
    return None if hours is None else START + timedelta(hours=hours)


def make_event(
    event_id: int,
    user_id: int | None,
    item_id: int,
    rating: float | None,
    hours: float | None = 0,
) -> tuple:
    return (
        event_id,
        user_id,
        item_id,
        rating,
        timestamp_at(hours),
        timestamp_at(event_id // 2),
    )


def compute_expected_vector(
    initial_vector: list[float], events: list[tuple], reg: float
) -> np.ndarray:
    w = np.array(initial_vector)
    for _, _, item_id, rating, *_ in events:
        h = np.array(VECTORS["item", item_id])
        w = w + 0.01 * ((rating - w @ h) * h - reg * w)
    return w


@pytest.fixture
def model(spark):
    return make_factor_model(spark, VECTORS)


def test_file_ingest_appends_each_file_once_and_quarantines_malformed_lines(
    spark, tmp_path
):
    (input_dir := tmp_path / "inbox").mkdir()
    for name, content in {
        "a 1.csv": "1,1,5\n1,1,5\nuser,item\n",
        "b.csv": "1,3,2\n",
    }.items():
        (input_dir / name).write_text(content)
        job = FileIngest(spark, str(tmp_path / "job"))
        job.start(stream_lines(spark, str(input_dir))).awaitTermination()
    assert sorted(job.receipts().collect()) == [
        ("a 1.csv", 0, 2, 5.0, 0, 0),
        ("b.csv", 2, 1, 2.0, 0, 2),
    ]
    assert job.quarantine().collect() == [("a 1.csv", "user,item", "short")]


def test_late_event_does_not_restore_deleted_rating(spark, tmp_path):
    source = FileStreamSource(spark, tmp_path)
    first_batch = [
        make_event(1, 1, 1, None, 5),
        make_event(2, 1, 2, 3.0, 5),
        make_event(3, 2, 1, 1.0, None),
        make_event(4, None, 1, 1.0),
    ]
    second_batch = [
        make_event(5, 1, 1, 4.0, -9000),
        make_event(6, 1, 2, 2.0, 5),
        make_event(7, 1, 2, nan, 6),
        make_event(0, 2, 1, 5.0),
        first_batch[1],
    ]
    for rows in (first_batch, second_batch):
        job = LiveRatings(spark, str(tmp_path / "job"))
        job.start(source.deliver(*rows)).awaitTermination()
    assert sorted(job.read().drop("rated_at").collect()) == [
        (1, 2, 2.0, 6),
        (2, 1, 5.0, 0),
    ]


@pytest.mark.parametrize(
    "published", [False, True], ids=["before publishing", "after publishing"]
)
def test_batch_is_applied_exactly_once_after_crash(
    spark, tmp_path, model, monkeypatch, published
):
    source = FileStreamSource(spark, tmp_path)
    job = DailyError(spark, str(tmp_path / "job"), model)
    original_publish = job.versions.publish

    def failing_publish(tables, **notes):
        if published:
            original_publish(tables, **notes)
        raise OSError("a crash made up for the test")

    monkeypatch.setattr(job.versions, "publish", failing_publish)
    with pytest.raises(StreamingQueryException, match="made up"):
        job.start(
            source.deliver(
                make_event(1, 1, 1, 4.0, 23.9), make_event(2, 9, 1, 4.0, -0.1)
            )
        ).awaitTermination()
    job = DailyError(spark, str(tmp_path / "job"), model)
    second_batch = [
        make_event(1, 1, 1, 4.0, 23.9),
        make_event(3, 2, 2, 3.0),
        make_event(4, 2, 2, 3.0, None),
    ]
    job.start(source.deliver(*second_batch)).awaitTermination()
    assert sorted(job.read().collect()) == [
        (timestamp_at(-1).date(), 1, 0, None),
        (START.date(), 2, 2, 2.0),
    ]


def test_gradients_accumulate_across_batches(spark, tmp_path, model):
    source = FileStreamSource(spark, tmp_path)
    job = ItemGradients(spark, str(tmp_path / "job"), model)
    job.start(
        source.deliver(make_event(1, 1, 1, 4.0), make_event(2, 1, 9, 4.0))
    ).awaitTermination()
    job.start(
        source.deliver(make_event(1, 1, 1, 4.0), make_event(3, 2, 1, 2.0))
    ).awaitTermination()
    assert job.read().collect() == [(1, 2, [1.0, -1.0])]


def test_request_scoring_deduplicates_requests_and_falls_back_to_means(
    spark, tmp_path, model
):
    ratings_df = make_ratings_df(
        spark, [(0, 1, 1, 5.0), (1, 1, 7, 1.0), (2, 2, 7, 3.0)]
    )
    source = FileStreamSource(spark, tmp_path, "score_requests")
    job = RequestScoring(spark, str(tmp_path / "job"), model, ratings_df)
    job.start(
        source.deliver((1, 2, 1, timestamp_at(0)), (2, None, 7, timestamp_at(0)))
    ).awaitTermination()
    job.start(
        source.deliver((1, 2, 1, timestamp_at(0)), (3, 1, None, timestamp_at(-9000)))
    ).awaitTermination()
    assert sorted(job.read().collect()) == [
        (1, 3.0, "model"),
        (2, 2.0, "item_mean"),
        (3, 3.0, "global_mean"),
    ]


def test_request_feedback_upserts_matches_regardless_of_arrival_order(
    spark, tmp_path, model
):
    request_source = FileStreamSource(spark, tmp_path, "score_requests")
    event_source = FileStreamSource(spark, tmp_path)
    job = RequestFeedback(spark, str(tmp_path / "job"), model)
    requests_df = request_source.deliver(
        (1, 1, 1, timestamp_at(20)),
        (2, 2, 2, timestamp_at(0)),
        (3, 9, 2, timestamp_at(23)),
    )
    job.start(
        job.timeline(
            requests_df,
            event_source.deliver(
                make_event(1, 1, 1, 5.0, 30), make_event(2, 2, 2, 1.0, 24)
            ),
        )
    ).awaitTermination()
    assert job.read().collect() == [(1, 1, 5.0, 3.0)]
    requests_df = request_source.deliver(
        (4, 1, 1, timestamp_at(22)),
        (5, 1, 1, timestamp_at(22)),
        (6, 1, 1, timestamp_at(31)),
    )
    job.start(
        job.timeline(
            requests_df,
            event_source.deliver(
                make_event(3, 9, 2, 2.0, 25), make_event(4, 2, 2, 1.0, 0)
            ),
        )
    ).awaitTermination()
    assert sorted(job.read().collect()) == [
        (1, 5, 5.0, 3.0),
        (3, 3, 2.0, None),
        (4, 2, 1.0, -2.0),
    ]


def test_user_adaptation_applies_events_in_order_across_batches(spark, tmp_path, model):
    source = FileStreamSource(spark, tmp_path)
    events = [make_event(n, 1, 1 + n % 2, float(n)) for n in range(6)]
    for rows in ([*events[2::-1], make_event(9, 9, 1, 1.0)], events[::-1]):
        job = UserAdaptation(spark, str(tmp_path / "job"), model)
        job.start(source.deliver(*rows)).awaitTermination()
    expected = VECTORS | {
        ("user", 1): compute_expected_vector(VECTORS["user", 1], events, 0.1 / 2)
    }
    brute.assert_same_model(brute.collect_model(job.read()), expected)
    assert job.read().filter("n_events > 0").select("id", "n_events").collect() == [
        (1, 6)
    ]


def test_hot_user_events_are_applied_in_parallel_chunks(spark, model, set_limits):
    set_limits(task_rows=7 * 64, broadcast_bytes=0)
    events = [
        make_event(n, 1 + (n % 100 == 0), 1 + n * n % 7 % 2, float(n % 5))
        for n in range(600)
    ]
    rows = adapt_users(
        create_small_dataframe(spark, events[::-1], SCHEMAS["rating_events"]),
        model,
        0.01,
        0.3,
    ).collect()
    assert len(rows) == 2
    for user_id, n_events, features in rows:
        user_events = [row for row in events if row[1] == user_id]
        assert (n_events, features) == (
            len(user_events),
            pytest.approx(
                compute_expected_vector(VECTORS["user", user_id], user_events, 0.3),
                rel=1e-11,
            ),
        )


def test_online_training_reduces_error_and_adds_new_users_and_items(
    spark, tmp_path, model
):
    source = FileStreamSource(spark, tmp_path)
    events = [
        make_event(1, 1, 1, 4.0),
        make_event(2, 8, 1, 1.0),
        make_event(3, 8, 9, 5.0),
    ]
    for rows in (events[:2], events[1:]):
        job = OnlineTraining(spark, str(tmp_path / "job"), model)
        job.start(source.deliver(*rows)).awaitTermination()
    counts = {row[:2]: row.n_events for row in job.read().collect()}
    assert counts == dict.fromkeys(VECTORS, 0) | brute.degrees(
        [row[:4] for row in events]
    )
    trained = brute.collect_model(job.read())
    assert (
        trained["user", 2].tolist() == VECTORS["user", 2]
        and brute.mse([events[0][:4]], trained) < 2
    )


def test_events_with_same_timestamp_can_span_batches(spark, tmp_path, model):
    source = FileStreamSource(spark, tmp_path)
    events = [make_event(n, 1, 1 + n % 2, float(n)) for n in range(5)]
    for rows in ([*events[:2], events[3]], [events[2], events[4]]):
        job = UserAdaptation(spark, str(tmp_path / "job"), model)
        job.start(source.deliver(*rows)).awaitTermination()
    (user,) = job.read().filter("n_events > 0").collect()
    assert (user.n_events, user.features) == (
        5,
        pytest.approx(
            compute_expected_vector(VECTORS["user", 1], events, 0.1 / 2), rel=1e-12
        ),
    )


def test_micro_batch_does_not_shuffle_model_too_large_to_broadcast(
    spark, tmp_path, set_limits, monkeypatch
):
    set_limits(task_rows=1000, broadcast_bytes=1000)
    large_model = make_factor_model(
        spark, VECTORS | {("user", key): [0.0, 0.0] for key in range(10, 100)}
    )
    assert large_model.keyed("user").for_broadcast is None
    monkeypatch.delattr(joins, "_salted_join")
    job = ItemGradients(spark, str(tmp_path / "job"), large_model)
    job.start(
        FileStreamSource(spark, tmp_path).deliver(
            make_event(1, 1, 1, 4.0), make_event(3, 2, 1, 2.0)
        )
    ).awaitTermination()
    assert job.read().collect() == [(1, 2, [1.0, -1.0])]
