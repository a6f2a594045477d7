"""Command-line interface for running a job on a workspace or a query on a directory of tables."""

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from functools import partial
from pathlib import Path
from types import ModuleType

from pyspark.sql import DataFrame, SparkSession

from staycast.clock import new_run_key
from staycast.config import Config
from staycast.models.store import ModelStore
from staycast.plans import promotion
from staycast.plans.deliveries import (
    CURRENT_LISTINGS,
    merge_deliveries,
    initialize_current_listings,
)
from staycast.plans.features import build_features
from staycast.plans.fresh_listings import score_downloads
from staycast.plans.nightly import (
    run_nightly_pipeline,
    resume_search_on_workspace,
    retrain_on_workspace,
)
from staycast.plans.scoring import score_features
from staycast.plans.serving import serve_requests
from staycast.queries import (
    cleaning,
    features,
    ingestion,
    metadata,
    metrics,
    predictions,
    registry,
    resampling,
    stored_models,
    training,
)
from staycast.session import build_session
from staycast.sources.dataset_info import merge_writes
from staycast.sources.tables import read_table, table_path
from staycast.sources.workspace import Workspace

QUERY_MODULES = (
    ingestion,
    cleaning,
    metadata,
    features,
    resampling,
    training,
    registry,
    metrics,
    stored_models,
    predictions,
)
_JOB_DESCRIPTIONS = {
    "features": "build the prepared, split and encoded tables",
    "retrain": "fit a new model on the workspace, register it and promote it if it is better",
    "score": "append the served model's predictions under a time partition",
    "nightly": "all three in a chain",
    "serve": "answer the table of requests from the workspace's features, encoder and model",
    "score-downloads": "predict for downloaded listings with the saved fill values, encoder and model",
    "resume-search": "finish the parameter search that was cut short last and refit its best trial",
    "register": "give each finished run in the experiment log a version",
    "promote": "compare the versions that await a decision with their champion",
    "deliver": "merge the downloads into the workspace's table of current listings",
    "merge-metadata": "merge the logged writes into the workspace's data set documents",
}


def discover_queries(
    modules: Sequence[ModuleType] = QUERY_MODULES,
) -> dict[str, Callable[[SparkSession, str], DataFrame]]:
    """Return the public functions defined in the query modules, keyed by name."""
    return {
        name: function
        for module in modules
        for name, function in vars(module).items()
        if inspect.isfunction(function)
        and function.__module__ == module.__name__
        and not name.startswith("_")
    }


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("staycast").setLevel(logging.INFO)
    if args.command == "list":
        for name, query in discover_queries().items():
            print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")
    elif args.command == "query":
        _run_query(build_session(), args)
    else:
        _run_job(build_session(), args)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    result_df = discover_queries()[args.name](spark, args.tables)
    if args.output:
        result_df.write.parquet(args.output)
    else:
        result_df.show()


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    workspace = Workspace(spark, args.workspace)
    config = Config.from_toml(args.config.read_text()) if args.config else Config()
    run_key = args.run_key or new_run_key()
    print(f"run key: {run_key}")
    store = ModelStore(workspace, args.tables)
    load_table = partial(read_table, spark, args.tables)
    match args.command:
        case "features":
            build_features(workspace, args.tables, config, run_key)
        case "retrain":
            retrain_on_workspace(store, config, run_key).show()
        case "score":
            score_features(store, config, run_key).show()
        case "nightly":
            run_nightly_pipeline(workspace, args.tables, config, run_key).show()
        case "serve":
            serve_requests(workspace, load_table("api_requests"), config, run_key)
        case "score-downloads":
            source = table_path(args.tables, "listing_files")
            score_downloads(
                store,
                load_table("listing_files"),
                load_table("exchange_rates"),
                source,
                config,
                run_key,
            ).show()
        case "resume-search":
            resume_search_on_workspace(store, config, run_key).show()
        case "register":
            promotion.register_model_versions(store, store.runs())
        case "promote":
            promotion.promote_model_versions(store, store.runs())
        case "deliver":
            if not workspace.table(CURRENT_LISTINGS).exists():
                initialize_current_listings(workspace, load_table("listings"))
            merge_deliveries(workspace, load_table("listing_files")).groupBy(
                "outcome"
            ).count().show()
        case "merge-metadata":
            merge_writes(workspace, load_table("dataset_info")).show()


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="staycast", description="Occupancy analytics for rental listings on Spark."
    )
    subparsers = parser.add_subparsers(dest="command", required=True)
    common_parser = argparse.ArgumentParser(add_help=False)
    common_parser.add_argument(
        "--tables", required=True, help="folder of the input tables"
    )
    for name, description in _JOB_DESCRIPTIONS.items():
        job_parser = subparsers.add_parser(
            name, help=description, parents=[common_parser]
        )
        job_parser.add_argument(
            "--workspace", required=True, help="folder that the jobs write to"
        )
        job_parser.add_argument("--config", type=Path, help="TOML file of settings")
        job_parser.add_argument(
            "--run-key", help="name of this run; repeat it to resume after a stop"
        )
    query_parser = subparsers.add_parser(
        "query", help="show or save the result of a query", parents=[common_parser]
    )
    query_parser.add_argument("name", choices=discover_queries(), metavar="name")
    query_parser.add_argument(
        "--output", help="new Parquet folder for the whole result"
    )
    subparsers.add_parser("list", help="list the queries")
    return parser
