"""Test that shuffle, write and re-read volumes grow no faster than the training workload."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from rankloom import cli
from rankloom.model import FactorModel
from rankloom.plans import preparation, training
from rankloom.plans.inputs_sql import INPUT_CTES
from rankloom.sources.folders import Folder
from rankloom.sources.versions import VersionStore
from rankloom.training.descent import StratifiedDescent
from rankloom.training.factorize import Settings, factorize
from rankloom.training.layout import RatingLayout
from rankloom.training.loop import initialize_state, train
from rankloom.training.matrix import RatingMatrix
from rankloom.training.placement import SplitBlockPlacement, WholeBlockPlacement
from tests import brute
from tests.plans import (
    count_scanned_files,
    get_shuffled_columns,
    count_shuffled_vectors,
)
from tests.samples import (
    HOT_USER,
    make_factor_model,
    make_ratings_df,
    make_skewed_problem,
)


@pytest.fixture
def as_if_large(monkeypatch):
    """Force the query plans used for large models, regardless of the number of vectors."""
    monkeypatch.setattr("rankloom.training.placement._UNSETTLED_WIDTH", 0)
    monkeypatch.setattr("rankloom.training.tiles._UNROUTED_WIDTH", 0)


def checkpoint_initial_state(spark, schedule, initial_model):
    return schedule.tiles.written(
        initialize_state(
            schedule.tiles, make_factor_model(spark, initial_model).vectors
        )
    )


def collect_state_model(schedule, state) -> brute.Model:
    return brute.collect_model(schedule.tiles.to_vectors(state.rows))


def get_shuffled_user_ids(shuffles: list[Counter]) -> set[int]:
    return {key for shuffle in shuffles for side, key in shuffle if side == "user"}


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(
    ("task_rows", "n_items", "kind", "heavy"),
    [
        (1_000_000, 30, WholeBlockPlacement, set()),
        (100, 30, SplitBlockPlacement, {HOT_USER}),
        (100, 900, SplitBlockPlacement, {HOT_USER}),
    ],
    ids=["whole blocks", "split blocks", "split blocks, items routed"],
)
def test_only_item_and_hot_user_vectors_are_shuffled(
    spark, set_limits, task_rows, n_items, kind, heavy
):
    set_limits(task_rows)
    ratings, initial_model = make_skewed_problem(600, 200, n_items)
    with RatingMatrix(make_ratings_df(spark, ratings)) as matrix:
        schedule = StratifiedDescent(lr=0.001, blocks=3).schedule(matrix, 3)
        final_state = schedule.advance(
            checkpoint_initial_state(spark, schedule, initial_model), 0, range(3)
        )
        assert isinstance(schedule.tiles.placement, kind)
        expected = brute.run_stratified_epoch(
            ratings, initial_model, 0.001, 0.1, 3, mean=False
        )
        brute.assert_same_model(
            initial_model | collect_state_model(schedule, final_state), expected
        )
        shuffles = count_shuffled_vectors(final_state.rows)
        partial_sum_shuffles = count_shuffled_vectors(
            final_state.rows, having="partial"
        )
    assert len(shuffles) >= 3 and get_shuffled_user_ids(shuffles) == heavy
    assert get_shuffled_user_ids(partial_sum_shuffles) == heavy and len(
        partial_sum_shuffles
    ) == 6 * len(heavy)


def test_lineage_is_truncated_within_long_checkpoint_intervals(spark, as_if_large):
    ratings, initial_model = make_skewed_problem(600, 40, 30)
    with RatingMatrix(make_ratings_df(spark, ratings)) as matrix:
        schedule = StratifiedDescent(lr=0.001, blocks=7).schedule(matrix, 3)
        final_state = schedule.advance(
            checkpoint_initial_state(spark, schedule, initial_model), 0, range(7)
        )
        expected = brute.run_stratified_epoch(
            ratings, initial_model, 0.001, 0.1, 7, mean=False
        )
        brute.assert_same_model(
            initial_model | collect_state_model(schedule, final_state), expected
        )
        assert (
            len(count_shuffled_vectors(final_state.rows)) == 1
            and len(matrix.scratch.names("state-*")) == 2
        )


def test_checkpoints_are_incremental_with_periodic_full_snapshots(
    spark, tmp_path, monkeypatch, as_if_large
):
    ratings, initial_model = make_skewed_problem(1500, 3000, 3000)
    checkpoints = VersionStore(Folder(spark, tmp_path / "checkpoints"))
    method = StratifiedDescent(lr=0.001, blocks=30)
    monkeypatch.setattr(checkpoints, "discard_own", lambda keep=0: None)
    with RatingMatrix(make_ratings_df(spark, ratings)) as matrix:
        fit = train(
            matrix,
            make_factor_model(spark, initial_model),
            method,
            1,
            str(tmp_path / "model"),
            checkpoints=checkpoints,
        )
    expected = brute.run_stratified_epoch(
        ratings, initial_model, 0.001, 0.1, 30, mean=False
    )
    brute.assert_same_model(brute.collect_model(fit.model.vectors), expected)

    versions = [version for version in checkpoints if version.schemas][::-1]
    assert [version.notes["position"] for version in versions] == list(range(3, 31, 3))
    for version in versions:
        strata = (
            range(30)
            if version.number % 8 == 0
            else range(3 * version.number, 3 * version.number + 3)
        )
        rating_counts = brute.degrees(
            [row for stratum in strata for row in brute.stratum(ratings, 30, stratum)]
        )
        assert sorted(
            version.table("vectors").select("side", F.explode("members")).collect()
        ) == sorted(rating_counts)
    assert (
        sum(version.folder.n_bytes() for version in versions)
        < len(versions) * versions[0].folder.n_bytes() / 2
    )


def test_resumed_fine_grid_job_matches_uninterrupted_run(spark, small_dir):
    events = brute.rows_of(
        f"{INPUT_CTES} SELECT event_id, user_id, item_id, rating FROM scored_live",
        small_dir,
    )
    expected = brute.run_stratified_epoch(
        events, brute.load_ratings_and_model(small_dir)[1], 0.1, 0.01, 100
    )
    brute.assert_same_model(
        brute.collect_model(training.factorize_resume_fine_grid(spark, small_dir)),
        expected,
    )


@pytest.mark.parametrize(
    ("task_rows", "method", "expected"),
    [
        (
            1_000_000,
            "stratified_mean",
            lambda *args: brute.run_stratified_epoch(*args, 0.005, 0.1, 2),
        ),
        (
            150,
            "stratified_mean",
            lambda *args: brute.run_stratified_epoch(*args, 0.005, 0.1, 2),
        ),
        (100, "stratified_sgd", lambda *args: brute.run_sgd_epoch(*args, 0.01, 0.1, 2)),
    ],
    ids=["whole blocks", "split blocks", "sliced cells"],
)
def test_second_fit_reuses_layout_without_copying_or_shuffling_ratings(
    spark, tmp_path, set_limits, task_rows, method, expected
):
    set_limits(task_rows)
    ratings, initial_model = make_skewed_problem(600, 200, 30)
    layout = RatingLayout.write(
        make_ratings_df(spark, ratings), str(tmp_path / "layout"), blocks=2
    )
    first_settings = Settings(method, rank=2, epochs=1, blocks=2, evaluate=False)
    factorize(
        layout,
        str(tmp_path / "first"),
        first_settings,
        checkpoint_dir=str(tmp_path / "kept"),
    )

    layout = RatingLayout(spark, str(tmp_path / "layout"))
    second_settings = Settings(method, 3, 1, 2, lr=0.005, reg=0.1)
    layout.ratings = layout.ratings.filter(
        "if(user_id IS NULL, false, raise_error('the ratings were read again'))"
    )
    second_run = factorize(
        layout,
        str(tmp_path / "second"),
        second_settings,
        make_factor_model(spark, initial_model),
        str(tmp_path / "kept"),
    )
    brute.assert_same_model(
        brute.collect_model(second_run.model.vectors), expected(ratings, initial_model)
    )
    with RatingMatrix(layout) as matrix:
        schedule = second_settings.method_for(matrix).schedule(matrix, 3)
        assert not matrix.scratch.exists()
        final_state = schedule.advance(
            checkpoint_initial_state(spark, schedule, initial_model), 0, range(2)
        )
        assert not any(
            {"rating", "ratings"} & set(columns)
            for columns in get_shuffled_columns(final_state.rows)
        )


def test_reading_one_stratum_prunes_other_partitions(spark, skewed_dir, tmp_path):
    preparation.block_assign(spark, skewed_dir, str(tmp_path))
    layout = RatingLayout(spark, str(tmp_path))
    assert sorted(layout.stratum(1).collect()) == sorted(
        preparation.stratum_select(spark, skewed_dir).collect()
    )
    assert 3 * count_scanned_files(layout.stratum(1)) == count_scanned_files(
        layout.ratings
    )
    with pytest.raises(ValueError, match="not one of the 3"):
        layout.stratum(3)
    with pytest.raises(FileNotFoundError):
        RatingLayout(spark, str(tmp_path / "ratings"))


def test_cli_trains_same_model_from_layout_and_source_files(spark, tmp_path):
    (tmp_path / "ratings.csv").write_text(
        "user,item,rating\n1,1,5\n4,2,3\n1,1,2\n4,1,1\n1,3,4\n"
    )
    csv_path = str(tmp_path / "ratings.csv")
    layout_path = str(tmp_path / "layout")
    cli.main(["layout", csv_path, layout_path, "--blocks", "2", "--quarantine"])
    models = []
    for source, read_options in (
        (csv_path, "--quarantine"),
        (layout_path, "--format layout"),
    ):
        options = f"--method stratified_sgd --blocks 2 --rank 2 --epochs 1 {read_options}".split()
        cli.main(["factorize", source, f"{source}-out", *options])
        models.append(
            brute.collect_model(FactorModel.load(spark, f"{source}-out/model").vectors)
        )
    brute.assert_same_model(*models, tolerance=0)
    assert spark.read.parquet(f"{layout_path}/quarantine").collect() == [
        ("ratings.csv", "user,item,rating", "bad_id")
    ]
