"""Tests for the training loop, the factorize job, the Spark ML estimator and the CLI."""

from pathlib import Path

import numpy as np
import pytest
from pyspark.errors import PySparkException
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.evaluation import RegressionEvaluator

from rankloom import cli
from rankloom.concurrency import map_concurrently
from rankloom.model import FactorModel
from rankloom.plans import training
from rankloom.sources.folders import Folder
from rankloom.sources.versions import VersionStore
from rankloom.training import loop
from rankloom.training.descent import SimultaneousDescent, StratifiedDescent
from rankloom.training.estimator import Factorizer
from rankloom.training.factorize import Settings, factorize, factorize_files
from rankloom.training.loop import DivergenceError, StepLimitReached, train
from rankloom.training.losses import fold_errors
from rankloom.training.matrix import RatingMatrix
from tests import brute
from tests.samples import make_factor_model, make_ratings_df


def write_files(directory: Path, files: dict[str, list[str]]) -> str:
    directory.mkdir()
    for name, lines in files.items():
        (directory / name).write_text("".join(f"{line}\n" for line in lines))
    return str(directory)


def test_restart_resumes_from_latest_complete_checkpoint(
    spark, skewed_dir, tmp_path, set_limits, caplog
):
    ratings, initial_model = brute.load_ratings_and_model(skewed_dir)
    method = StratifiedDescent(lr=0.001, blocks=2)
    checkpoint_dir = tmp_path / "checkpoints"

    def run_training(
        method,
        ratings=ratings,
        initial_model=initial_model,
        output_name="model",
        **options,
    ):
        with RatingMatrix(make_ratings_df(spark, ratings)) as matrix:
            options |= {
                "checkpoints": VersionStore(Folder(spark, checkpoint_dir)),
                "checkpoint_interval": 2,
            }
            return train(
                matrix,
                make_factor_model(spark, initial_model),
                method,
                2,
                str(tmp_path / output_name),
                **options,
            )

    with pytest.raises(StepLimitReached):
        run_training(method, stop_after=3)
    # Simulate the partial files left by a crash while writing a later checkpoint.
    (checkpoint_dir / "v0000000007-crashed" / "vectors").mkdir(parents=True)
    (checkpoint_dir / "v0000000007-crashed" / "vectors" / "part-0.parquet").write_bytes(
        b"PAR1"
    )
    paths_before_resume = set(checkpoint_dir.iterdir())
    modified_ratings = [(*ratings[0][:3], 9.0), *ratings[1:]]
    scaled_model = {key: 2 * x for key, x in initial_model.items()}
    for mismatched_args in (
        (StratifiedDescent(lr=0.002, blocks=2),),
        (method, modified_ratings),
        (method, ratings, scaled_model),
    ):
        with pytest.raises(ValueError, match="another run"):
            run_training(*mismatched_args)

    set_limits(task_rows=200)
    with caplog.at_level("INFO", "rankloom"):
        fit = run_training(method)
    assert "resuming after sub-step 2" in caplog.text
    first_epoch_model = brute.run_stratified_epoch(
        ratings, initial_model, 0.001, 0.1, 2, mean=False
    )
    second_epoch_model = brute.run_stratified_epoch(
        ratings, first_epoch_model, 0.001, 0.1, 2, mean=False
    )
    brute.assert_same_model(brute.collect_model(fit.model.vectors), second_epoch_model)
    history = fit.history.collect()
    assert [row.loss for row in history] == pytest.approx(
        [brute.mse(ratings, first_epoch_model), brute.mse(ratings, second_epoch_model)]
    )
    assert history[1].total_seconds == pytest.approx(
        history[0].seconds + history[1].seconds
    )
    (completion_marker,) = set(checkpoint_dir.iterdir()) ^ paths_before_resume
    assert not (completion_marker / "vectors").exists()

    expected = brute.mse(
        modified_ratings,
        brute.run_stratified_epoch(
            modified_ratings, initial_model, 0.001, 0.1, 2, mean=False
        ),
    )
    assert run_training(
        method, modified_ratings, output_name="next model"
    ).history.first().loss == pytest.approx(expected)


def test_training_recovers_from_loss_of_all_cached_blocks(
    spark, skewed_dir, tmp_path, monkeypatch
):
    ratings, reference_model = brute.load_ratings_and_model(skewed_dir)

    def compute_errors_and_evict_cache(*args):
        errors = fold_errors(*args)
        for cached_rdd in list(spark.sparkContext._jsc.getPersistentRDDs().values()):
            cached_rdd.unpersist(True)
        return errors

    monkeypatch.setattr(loop, "fold_errors", compute_errors_and_evict_cache)
    with RatingMatrix(make_ratings_df(spark, ratings)) as matrix:
        fit = train(
            matrix,
            make_factor_model(spark, reference_model),
            SimultaneousDescent(),
            3,
            str(tmp_path / "model"),
            checkpoint_interval=2,
        )
    for _ in range(3):
        reference_model = brute.run_simultaneous_epoch(
            ratings, reference_model, 0.1, 0.01
        )
    brute.assert_same_model(brute.collect_model(fit.model.vectors), reference_model)


def test_training_preserves_session_config_and_cleans_up_scratch_data(
    spark, skewed_dir, tmp_path
):
    ratings, initial_model = brute.load_ratings_and_model(skewed_dir)
    original_conf = spark.conf.getAll
    with RatingMatrix(make_ratings_df(spark, ratings)) as matrix:
        method = StratifiedDescent(lr=0, blocks=2)
        fit = train(
            matrix,
            make_factor_model(spark, initial_model),
            method,
            2,
            str(tmp_path / "model"),
            evaluate=False,
        )
        assert spark.conf.getAll == original_conf
    assert fit.model.vectors.sparkSession is spark
    brute.assert_same_model(
        brute.collect_model(fit.model.vectors), initial_model, tolerance=0
    )
    assert [row[:3] for row in fit.history.collect()] == [
        (0, None, None),
        (1, None, None),
    ]
    assert not matrix.scratch.exists() and not matrix.degrees.is_cached
    assert spark.conf.get("spark.sql.adaptive.enabled") == "true"
    assert spark.conf.get("spark.sql.shuffle.partitions") == "4"


@pytest.mark.parametrize(
    ("evaluate", "error"), [(True, DivergenceError), (False, PySparkException)]
)
def test_diverged_model_is_not_saved(spark, skewed_dir, tmp_path, evaluate, error):
    settings = Settings(epochs=1, lr=1e60, evaluate=evaluate)
    with pytest.raises(error, match="lower the learning rate"):
        factorize(
            make_ratings_df(spark, brute.load_ratings_and_model(skewed_dir)[0]),
            str(tmp_path),
            settings,
        )
    with pytest.raises(FileNotFoundError):
        FactorModel.load(spark, str(tmp_path / "model"))


def test_factorize_rejects_empty_ratings(spark, tmp_path):
    with pytest.raises(ValueError, match="no ratings"):
        factorize(make_ratings_df(spark, []), str(tmp_path), Settings())


def test_zero_epochs_returns_initial_model(spark, tmp_path):
    run = factorize(
        make_ratings_df(spark, [(0, 1, 2, 3.0)]), str(tmp_path), Settings(epochs=0)
    )
    assert (
        sorted(run.model.vectors.collect()) == sorted(run.start.vectors.collect()) != []
    )
    assert run.history.isEmpty()


def test_sgd_from_files_follows_file_order(spark, tmp_path):
    rng = np.random.default_rng(0)
    ratings = [
        (n, *rng.integers(0, 6, 2).tolist(), float(rng.integers(1, 6)))
        for n in range(200)
    ]
    lines = [f"{user + 1}::{item + 1}::{rating}" for _, user, item, rating in ratings]
    input_dir = write_files(
        tmp_path / "in",
        {"c.dat": lines[150:], "a.dat": lines[:20], "b.dat": lines[20:150]},
    )
    settings = Settings(method="stratified_sgd", rank=20, epochs=1, scale=1, seed=5)
    progress_df = factorize_files(
        spark, input_dir, str(tmp_path / "out"), settings, "dat"
    ).progress()
    expected = brute.run_sgd_epoch(
        ratings, brute.collect_model(progress_df, "start_features"), 0.01, 0.1, 3
    )
    brute.assert_same_model(brute.collect_model(progress_df), expected)


def test_cli_trains_dense_model_and_quarantines_invalid_records(spark, tmp_path):
    input_dir = write_files(
        tmp_path / "in",
        {"ratings.csv": ["user,item,rating", "1,1,5", "4,2,3", "0,1,2", "4,1,1"]},
    )
    options = "--method alternating --rank 2 --epochs 1 --dense --quarantine --residual-norm".split()
    cli.main(["factorize", input_dir, str(tmp_path / "out"), *options])
    initial_model, model = (
        brute.collect_model(
            FactorModel.load(spark, str(tmp_path / "out" / name), rank=2).vectors
        )
        for name in ("start", "model")
    )
    ratings = [(0, 0, 0, 5), (1, 3, 1, 3), (2, 3, 0, 1)]
    assert sorted(initial_model) == [
        ("item", 0),
        ("item", 1),
        *(("user", key) for key in range(4)),
    ]
    brute.assert_same_model(
        model, brute.run_stratified_epoch(ratings, initial_model, 0.1, 0.01)
    )
    (epoch,) = spark.read.parquet(str(tmp_path / "out" / "history")).collect()
    assert epoch.loss == pytest.approx(brute.mse(ratings, model))
    assert epoch.residual_norm == pytest.approx(
        brute.sum_residual_norms(ratings, model)
    )
    assert sorted(
        spark.read.parquet(str(tmp_path / "out" / "quarantine")).collect()
    ) == [
        ("ratings.csv", "0,1,2", "id_out_of_range"),
        ("ratings.csv", "user,item,rating", "bad_id"),
    ]


def test_cli_lists_and_runs_jobs(spark, skewed_dir, tmp_path, capsys):
    cli.main(["jobs"])
    assert "ratings_profile" in capsys.readouterr().out
    cli.main(
        [
            "run",
            "block_assign",
            skewed_dir,
            "--out-dir",
            str(tmp_path),
            "--result",
            str(tmp_path / "result"),
        ]
    )
    stratum_df = spark.read.parquet(str(tmp_path / "ratings" / "stratum=1"))
    assert (
        stratum_df.count()
        == spark.read.parquet(str(tmp_path / "result")).filter("stratum = 1").count()
        > 0
    )


def test_estimator_recovers_synthetic_low_rank_matrix(spark):
    rng = np.random.default_rng(7)
    true_matrix = rng.normal(size=(120, 3)) @ rng.normal(size=(3, 60))
    ratings = [
        (n, user, item, value)
        for n, ((user, item), value) in enumerate(np.ndenumerate(true_matrix))
    ]
    train_mask = rng.random(len(ratings)) < 0.5
    estimator = Factorizer(method="least_squares", epochs=5)
    model = estimator.fit(
        make_ratings_df(spark, [row for row in ratings if train_mask[row[0]]]),
        {estimator.rank: 3},
    )
    predictions_df = model.transform(
        make_ratings_df(spark, [row for row in ratings if not train_mask[row[0]]])
    )
    assert model.factors.rank == 3
    assert (
        RegressionEvaluator(labelCol="rating", metricName="mse").evaluate(
            predictions_df
        )
        < 0.01 * true_matrix.var()
    )


def test_factorize_purchases_reduces_loss(spark, small_dir):
    first_epoch, second_epoch = (
        training.factorize_purchases(spark, small_dir).orderBy("epoch").collect()
    )
    assert (first_epoch.n_ratings, first_epoch.n_users, first_epoch.n_items) == (
        5382,
        150,
        200,
    )
    assert second_epoch.loss < first_epoch.loss


@pytest.mark.parametrize(
    "task_rows", [1_000_000, 200], ids=["whole blocks", "split blocks"]
)
def test_running_loss_is_accumulated_per_cell(spark, skewed_dir, set_limits, task_rows):
    set_limits(task_rows)
    ratings, model = brute.load_ratings_and_model(skewed_dir)
    lr = min(0.01, 0.5 / max(brute.degrees(ratings).values()))
    expected = []
    for epoch in range(3):
        cell_stats = []
        for stratum in range(3):
            stratum_ratings = brute.stratum(ratings, 3, stratum)
            model = brute.run_stratified_epoch(
                stratum_ratings, model, lr, 0.1, mean=False
            )
            for block in range(3):
                cell_ratings = [row for row in stratum_ratings if row[1] % 3 == block]
                cell_stats.append(
                    (
                        epoch,
                        stratum,
                        block,
                        (block + stratum) % 3,
                        len(cell_ratings),
                        brute.sum_residual_norms(cell_ratings, model),
                    )
                )
        expected += [
            (*stats, sum(row[-1] for row in cell_stats) / 3) for stats in cell_stats
        ]
    np.testing.assert_allclose(
        sorted(training.factorize_running_loss(spark, skewed_dir).collect()), expected
    )


def test_concurrent_fits_match_serial_fits(spark, skewed_dir):
    ratings, initial_model = brute.load_ratings_and_model(skewed_dir)

    def fit(lr):
        estimator = Factorizer(
            make_factor_model(spark, initial_model),
            method="alternating",
            epochs=1,
            lr=lr,
            evaluate=False,
        )
        return brute.collect_model(
            estimator.fit(make_ratings_df(spark, ratings)).factors.vectors
        )

    for lr, model in zip(
        (0.1, 0.02), map_concurrently(spark, fit, (0.1, 0.02)), strict=True
    ):
        brute.assert_same_model(
            model, brute.run_stratified_epoch(ratings, initial_model, lr, 0.01)
        )


def test_pipelines_can_be_saved_and_loaded(spark, tmp_path):
    ratings_df = make_ratings_df(spark, [(0, 1, 2, 3.0), (1, 2, 2, 1.0)])
    estimator = Factorizer(on_missing="drop", method="alternating", rank=2, epochs=1)
    Pipeline(stages=[estimator]).save(str(tmp_path / "plan"))
    fitted_model = Pipeline.load(str(tmp_path / "plan")).fit(ratings_df)
    fitted_model.save(str(tmp_path / "fitted"))
    loaded_model = PipelineModel.load(str(tmp_path / "fitted"))
    with_unknown_user_df = ratings_df.union(make_ratings_df(spark, [(2, 9, 2, 1.0)]))
    assert loaded_model.stages[0].factors.rank == 2
    assert sorted(loaded_model.transform(with_unknown_user_df).collect()) == sorted(
        fitted_model.transform(ratings_df).collect()
    )
