"""Command-line interface with the ``factorize``, ``layout``, ``run`` and ``jobs`` subcommands."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from dataclasses import fields

from pyspark.sql import DataFrame

from rankloom.plans import evaluation, factors, preparation, recommendation, training
from rankloom.settings import build_session
from rankloom.sources.text import SEPARATORS
from rankloom.training.factorize import (
    LOSSES,
    METHODS,
    Settings,
    factorize,
    factorize_files,
    build_layout_from_files,
)
from rankloom.training.layout import RatingLayout

_LAYOUT_DIR = "layout"


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rankloom").setLevel(logging.INFO)
    options.command(options)


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public job functions in ``rankloom.plans``, keyed by name."""
    return {
        name: job
        for module in (preparation, factors, training, evaluation, recommendation)
        for name, job in vars(module).items()
        if inspect.isfunction(job)
        and job.__module__ == module.__name__
        and not name.startswith("_")
    }


def _factorize(options: argparse.Namespace) -> None:
    settings = Settings(
        **{field.name: getattr(options, field.name) for field in fields(Settings)}
    )
    spark = build_session("rankloom factorize")
    checkpoint_dir = options.checkpoint_dir
    if options.format == _LAYOUT_DIR:
        run = factorize(
            RatingLayout(spark, options.input),
            options.out_dir,
            settings,
            checkpoint_dir=checkpoint_dir,
        )
    else:
        read_args = options.format, options.quarantine
        run = factorize_files(
            spark, options.input, options.out_dir, settings, *read_args, checkpoint_dir
        )
    history = (
        run.history if settings.residual_norm else run.history.drop("residual_norm")
    )
    history.orderBy("epoch").show(settings.epochs)


def _lay_out(options: argparse.Namespace) -> None:
    read_args = options.format, options.quarantine, options.dense
    layout = build_layout_from_files(
        build_session("rankloom layout"),
        options.input,
        options.out_dir,
        options.blocks,
        *read_args,
    )
    layout.ratings.groupBy("stratum").count().orderBy("stratum").show(options.blocks)


def _run(options: argparse.Namespace) -> None:
    job = discover_jobs()[options.job]
    job_kwargs = (
        {"out_dir": options.out_dir}
        if "out_dir" in inspect.signature(job).parameters
        else {}
    )
    result = job(
        build_session(f"rankloom {options.job}"), options.data_dir, **job_kwargs
    )
    if options.result:
        result.write.parquet(options.result)
    else:
        result.show(truncate=60)


def _list_jobs(options: argparse.Namespace) -> None:
    for name, job in discover_jobs().items():
        print(f"{name:28}{inspect.getdoc(job).splitlines()[0]}")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="rankloom", description="Factorize sparse rating matrices on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    factorize_parser = subparsers.add_parser(
        "factorize", help="train a model from rating files or their layout"
    )
    factorize_parser.set_defaults(command=_factorize, **vars(Settings()))
    add_arg = factorize_parser.add_argument
    add_arg(
        "input",
        help="a file or folder of headerless user, item, rating lines with ids counted from 1",
    )
    add_arg(
        "out_dir",
        help="a new folder for the starting and final model, the loss log and the counts",
    )
    add_arg(
        "--format",
        choices=[*SEPARATORS, _LAYOUT_DIR],
        default="csv",
        help="csv separates by ',' and dat by '::'",
    )
    add_arg(
        "--quarantine",
        action="store_true",
        help="set malformed lines aside instead of failing",
    )
    add_arg("--method", choices=METHODS, help="default: %(default)s")
    add_arg("--rank", type=int, help="length of the vectors; default: %(default)s")
    add_arg("--epochs", type=int, help="default: %(default)s")
    add_arg("--blocks", type=int, help="blocks per side; default: %(default)s")
    add_arg(
        "--shards",
        type=int,
        help="user shards of the alternating method; default: %(default)s",
    )
    add_arg(
        "--lr",
        type=float,
        help="learning rate; default: 0.01, or 0.1 on mean gradients",
    )
    add_arg(
        "--reg",
        type=float,
        help="regularization; default: 0.1, or 0.01 on means and in least squares",
    )
    add_arg(
        "--safe-rate",
        action="store_true",
        help="lower the rate until summed gradients are stable",
    )
    add_arg(
        "--scale",
        type=float,
        help="gradient scale of per-rating descent; default: %(default)s",
    )
    add_arg("--seed", type=int, help="default: %(default)s")
    add_arg(
        "--std",
        type=float,
        help="standard deviation of the starting vectors; default: %(default)s",
    )
    add_arg(
        "--dense",
        action="store_true",
        help="give a vector to every id up to the largest",
    )
    add_arg(
        "--evaluate",
        action=argparse.BooleanOptionalAction,
        help="measure the loss after each epoch",
    )
    add_arg(
        "--loss",
        choices=LOSSES,
        help="running_norm is gathered stratum by stratum; default: %(default)s",
    )
    add_arg(
        "--residual-norm",
        action="store_true",
        help="also measure the summed residual norm after each epoch",
    )
    add_arg(
        "--checkpoint-interval",
        type=int,
        help="sub-steps between checkpoints; default: %(default)s",
    )
    add_arg(
        "--checkpoint-dir",
        help="keep the checkpoints here, and resume from those found",
    )

    layout_parser = subparsers.add_parser(
        _LAYOUT_DIR,
        help="store rating files once, for many runs of 'factorize --format layout'",
    )
    layout_parser.set_defaults(command=_lay_out)
    add_arg = layout_parser.add_argument
    add_arg("input", help="a file or folder of rating files")
    add_arg("out_dir", help="a new folder for the layout")
    add_arg("--format", choices=SEPARATORS, default="csv", help="default: %(default)s")
    add_arg(
        "--quarantine",
        action="store_true",
        help="set malformed lines aside instead of failing",
    )
    add_arg(
        "--blocks",
        type=int,
        default=Settings().blocks,
        help="blocks per side; default: %(default)s",
    )
    add_arg(
        "--dense",
        action="store_true",
        help="count ids that don't fit a dense model as malformed",
    )

    run_parser = subparsers.add_parser("run", help="run a job over a data folder")
    run_parser.set_defaults(command=_run)
    run_parser.add_argument(
        "job",
        choices=discover_jobs(),
        metavar="job",
        help="one of those that 'rankloom jobs' lists",
    )
    run_parser.add_argument(
        "data_dir", help="the folder with ratings.parquet and the other input tables"
    )
    run_parser.add_argument(
        "--out-dir", help="where the job writes its tables, if it has any"
    )
    run_parser.add_argument(
        "--result", help="write the returned rows here instead of showing the first few"
    )

    subparsers.add_parser("jobs", help="list the jobs").set_defaults(command=_list_jobs)
    return parser
