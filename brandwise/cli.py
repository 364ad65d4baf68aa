"""Brand recommendations from card purchases. Cluster size and memory are set with spark-submit, not here."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from brandwise.config import SEPARATOR, SPLITS, MatrixFiles, Settings
from brandwise.plans.end_to_end import run_recommender
from brandwise.plans.evaluation import evaluate
from brandwise.plans.exchange import (
    evaluate_mllib_model,
    export_workspace,
    recall_from_text,
)
from brandwise.plans.preparation import MatrixPaths, describe_stages, prepare, refilter
from brandwise.plans.training import MODEL, train_and_rank
from brandwise.queries.index import discover_queries, get_query_summary
from brandwise.session import with_recommended_settings
from brandwise.sources.feed_files import read_lines
from brandwise.sources.outputs import Workspace
from brandwise.streaming.feeds import summarize_ingested_files, ingest_lines

_MAX_ROWS_SHOWN = 100


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the arguments (``sys.argv`` by default) and run the selected command."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options.run(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="brandwise", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    commands = {}
    jobs = (
        _run,
        _prepare,
        _refilter,
        _train,
        _evaluate,
        _evaluate_mllib,
        _recall,
        _export,
        _ingest,
    )
    for handler in (*jobs, _status, _list, _query):
        name = handler.__name__.lstrip("_").replace("_", "-")
        commands[handler] = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        commands[handler].set_defaults(run=handler)
        if handler not in (_list, _query):
            commands[handler].add_argument(
                "settings",
                type=_read_settings,
                help="TOML file with paths and parameters",
            )
    for handler in (_run, _prepare):
        commands[handler].add_argument(
            "--resume",
            action="store_true",
            help="keep the stages that the last run finished",
        )
    commands[_evaluate_mllib].add_argument(
        "--model", required=True, help="folder that MLlib saved the model to"
    )
    commands[_recall].add_argument(
        "--lists", required=True, help="text with a line cust_id|[3, 6, 4] per customer"
    )
    for handler in (_evaluate_mllib, _recall):
        for split in SPLITS:
            commands[handler].add_argument(
                f"--{split}", required=True, help="text with lines cust_id|brand_id|txn"
            )
        commands[handler].add_argument(
            "--brand-map", required=True, help="text with lines brand|brand_id"
        )
        commands[handler].add_argument(
            "--separator",
            default=SEPARATOR,
            help="what separates the fields of those lines",
        )
    commands[_ingest].add_argument(
        "--every", help='keep running, with a batch at an interval such as "5 minutes"'
    )
    commands[_query].add_argument("name", choices=discover_queries(), metavar="name")
    commands[_query].add_argument("tables", help="folder that holds <table>.parquet")
    commands[_query].add_argument(
        "--output",
        help="new folder for the result; without it, the first rows are shown",
    )
    return parser


def _run(options: argparse.Namespace) -> None:
    """Run preparation, training and evaluation end to end."""
    _show_scorecard(
        run_recommender(_get_spark_session(options), options.settings, options.resume)
    )


def _prepare(options: argparse.Namespace) -> None:
    """Encode the raw feeds and filter the matrix."""
    settings, workspace = _open_workspace(options)
    stages = prepare(
        settings.feeds,
        settings.allow_list,
        workspace,
        settings.preparation,
        options.resume,
    )
    describe_stages(stages).show()


def _refilter(options: argparse.Namespace) -> None:
    """Filter the encoded matrix again with the current thresholds and allow-list, without reading the feeds."""
    settings, workspace = _open_workspace(options)
    rules = settings.preparation
    describe_stages(
        refilter(
            workspace,
            settings.allow_list,
            rules.brand_threshold,
            rules.customer_threshold,
        )
    ).show()


def _train(options: argparse.Namespace) -> None:
    """Fit and save the model, and write every customer's ranked list."""
    settings, workspace = _open_workspace(options)
    train_and_rank(
        MatrixPaths.prepared_in(workspace),
        settings.allow_list,
        workspace,
        settings.model,
    )


def _evaluate(options: argparse.Namespace) -> None:
    """Write and show the scorecard of the saved model."""
    settings, workspace = _open_workspace(options)
    model_path = workspace.output(MODEL).root.path
    paths = MatrixPaths.prepared_in(workspace)
    _show_scorecard(
        evaluate(model_path, paths, settings.allow_list, workspace, settings.evaluation)
    )


def _evaluate_mllib(options: argparse.Namespace) -> None:
    """Write and show the scorecard of a saved MLlib model, evaluated on a matrix stored as text."""
    (settings, workspace), files = _open_workspace(options), _matrix_files(options)
    _show_scorecard(
        evaluate_mllib_model(
            options.model, files, settings.allow_list, workspace, settings.evaluation
        )
    )


def _recall(options: argparse.Namespace) -> None:
    """Write and show the hit rates of ranked lists stored as text, without loading a model."""
    (settings, workspace), files = _open_workspace(options), _matrix_files(options)
    hit_rates = recall_from_text(
        options.lists, files, settings.allow_list, workspace, settings.evaluation
    )
    hit_rates.orderBy("n").show(_MAX_ROWS_SHOWN)


def _export(options: argparse.Namespace) -> None:
    """Write the matrix, the id maps, the ranked lists and the ranks per customer as delimited text."""
    _, workspace = _open_workspace(options)
    print(export_workspace(workspace).folder.path)


def _ingest(options: argparse.Namespace) -> None:
    """Incrementally load new feed files into a typed table, processing each line exactly once."""
    settings, workspace = _open_workspace(options)
    job = ingest_lines(
        read_lines(workspace.spark.readStream, settings.feeds), settings.feeds.separator
    )
    if options.every:
        job.start(workspace.output("ingested"), options.every).awaitTermination()
    else:
        summarize_ingested_files(job.catch_up(workspace.output("ingested"))).show(
            _MAX_ROWS_SHOWN, truncate=60
        )


def _status(options: argparse.Namespace) -> None:
    """Show the path and run metrics of the current version of each output."""
    _, workspace = _open_workspace(options)
    for name, version in workspace.published().items():
        print(f"{name}: {version.folder.path}")
        for label, value in version.notes.items():
            if not isinstance(value, list):
                print(f"    {label} = {value}")


def _list(_: argparse.Namespace) -> None:
    """List the built-in queries and their descriptions."""
    for name, query in discover_queries().items():
        print(f"{name:36}{get_query_summary(query)}")


def _query(options: argparse.Namespace) -> None:
    """Run a built-in query on a directory of Parquet tables."""
    result = discover_queries()[options.name](
        _get_spark_session(options), options.tables
    )
    if options.output:
        result.write.parquet(options.output)
    else:
        result.show(_MAX_ROWS_SHOWN, truncate=60)


def _read_settings(path: str) -> Settings:
    try:
        return Settings.from_toml(Path(path).read_text(encoding="utf-8"))
    except (OSError, TypeError, ValueError) as error:
        raise argparse.ArgumentTypeError(str(error)) from error


def _get_spark_session(options: argparse.Namespace) -> SparkSession:
    """Get a session with the Spark UI disabled, to avoid exposing card data paths and query plans on the network."""
    builder = SparkSession.builder.appName(f"brandwise {options.command}").config(
        "spark.ui.enabled", False
    )
    return with_recommended_settings(builder.getOrCreate())


def _open_workspace(options: argparse.Namespace) -> tuple[Settings, Workspace]:
    return options.settings, Workspace(
        _get_spark_session(options), options.settings.workspace
    )


def _matrix_files(options: argparse.Namespace) -> MatrixFiles:
    return MatrixFiles(
        options.train, options.valid, options.brand_map, options.separator
    )


def _show_scorecard(scorecard: DataFrame) -> None:
    scorecard.orderBy("metric", "n").show(_MAX_ROWS_SHOWN)
