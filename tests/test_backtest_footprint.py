"""Test that a backtest needs only one fit's worth of shuffle storage, regardless of how many fits it runs."""

import time
from pathlib import Path

from rankloom.training import backtest


def test_large_fit_removes_shuffle_files_before_next_fit_starts(
    spark, set_limits, monkeypatch, tmp_path
):
    set_limits(task_rows=150)
    local_dirs = (
        spark._jvm.org.apache.spark.SparkEnv.get()
        .blockManager()
        .diskBlockManager()
        .localDirsString()
    )
    events = []

    def list_shuffle_files():
        return {
            file
            for local_dir in local_dirs
            for file in Path(local_dir).glob("*/shuffle_*.data")
        }

    class RatingMatrixSpy(backtest.RatingMatrix):
        def __enter__(self):
            self.before = list_shuffle_files()
            events.append("start")
            return self

        def __exit__(self, *exc_info):
            super().__exit__(*exc_info)
            deadline = time.monotonic() + 10
            while list_shuffle_files() - self.before and time.monotonic() < deadline:
                time.sleep(0.1)
            events.append(list_shuffle_files() - self.before)

    monkeypatch.setattr(backtest, "RatingMatrix", RatingMatrixSpy)
    columns = (
        "id AS rating_id",
        "id % 70 AS user_id",
        "id % 11 AS item_id",
        "double(id % 5) AS rating",
    )
    ratings_df = spark.range(600).selectExpr(
        *columns, "timestamp_seconds(id * 50000) AS rated_at"
    )
    report = backtest.backtest(ratings_df, 3, str(tmp_path), n_quarters=2).collect()
    assert events == ["start", set(), "start", set()]
    assert len(report) == 3 and all(row.n_scored == row.n_test for row in report)
