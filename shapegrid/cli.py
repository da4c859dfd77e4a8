"""Command-line interface. Each job is a subcommand whose arguments are derived from its function signature."""

from __future__ import annotations

import argparse
import inspect
import json
import logging
import os
import time
import typing
from collections.abc import Callable, Sequence
from typing import Any

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from shapegrid.index import GridIndex
from shapegrid.plans import (
    collection,
    histories,
    indexing,
    learning,
    loading,
    maintenance,
    relational,
    searching,
)
from shapegrid.queries import catalogue
from shapegrid.runtime import start_session
from shapegrid.sources.store import Store
from shapegrid.streaming import indexing as index_streams
from shapegrid.streaming import monitoring
from shapegrid.streaming import searching as search_streams
from shapegrid.streaming import sensors as sensor_streams

log = logging.getLogger(__name__)

PASSWORD_VARIABLE = "SHAPEGRID_JDBC_PASSWORD"

JOBS = (
    collection.generate_walks,
    collection.generate_queries,
    collection.ingest_text,
    collection.validate_inputs,
    collection.cut_readings,
    collection.store_collection,
    collection.merge_changes,
    indexing.build_index,
    indexing.append_to_index,
    indexing.store_sketches,
    indexing.index_sketches,
    indexing.tune_index,
    loading.load_datasets,
    loading.load_manifest,
    maintenance.cluster_index,
    maintenance.bucket_index,
    maintenance.relocate_series,
    maintenance.update_index,
    maintenance.expire_index,
    maintenance.audit_index,
    maintenance.compact_output,
    searching.search_index,
    searching.search_patterns,
    searching.build_and_search,
    searching.full_cycle,
    searching.refresh_results,
    searching.sweep_thresholds,
    searching.check_candidates,
    searching.search_exactly,
    searching.search_to_recall,
    searching.search_sketches,
    relational.load_database,
    relational.append_to_database,
    relational.index_database,
    relational.search_database,
    relational.sweep_database,
    relational.full_database_cycle,
    histories.index_histories,
    histories.search_histories,
    learning.learn_centroids,
    learning.learn_vectors,
    learning.train_classifier,
    learning.classify_series,
    index_streams.append_arrivals,
    index_streams.follow_changes,
    search_streams.answer_queries,
    search_streams.track_best_matches,
    search_streams.alert_on_patterns,
    search_streams.match_streams,
    sensor_streams.sketch_windows,
    sensor_streams.alert_on_breaks,
    monitoring.monitor_feed,
    catalogue.run_analysis,
)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shapegrid", description="Similarity search over time series, on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        description = inspect.getdoc(job).replace("``", "")
        name = job.__name__.replace("_", "-")
        _add_arguments(
            subparsers.add_parser(
                name, help=description.splitlines()[0], description=description
            ),
            job,
        )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    options = vars(build_parser().parse_args(argv))
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("shapegrid").setLevel(logging.INFO)
    job, spark = options.pop("job"), start_session()
    start_time = time.monotonic()
    _handle_result(job(spark, **options))
    log.info("%s took %.1f s", job.__name__, time.monotonic() - start_time)


def _add_arguments(subparser: argparse.ArgumentParser, job: Callable) -> None:
    subparser.set_defaults(job=job)
    hints = typing.get_type_hints(job)
    for name, parameter in list(inspect.signature(job).parameters.items())[1:]:
        arg_type = next(iter(typing.get_args(hints[name])), hints[name])
        flag = f"--{name.replace('_', '-')}"
        if name == "password":
            # Read from the environment, since command-line arguments are visible to other users on the host.
            subparser.set_defaults(password=os.environ.get(PASSWORD_VARIABLE))
            subparser.epilog = (
                f"The database password is read from {PASSWORD_VARIABLE}."
            )
        elif parameter.default is inspect.Parameter.empty:
            subparser.add_argument(name, type=arg_type)
        elif arg_type is bool:
            subparser.add_argument(
                flag, action=argparse.BooleanOptionalAction, default=parameter.default
            )
        else:
            subparser.add_argument(
                flag,
                type=arg_type,
                default=parameter.default,
                help="default: %(default)s",
            )


def _handle_result(result: Any) -> None:
    """Wait for a streaming query to terminate, or print the result of a batch job."""
    if isinstance(result, GridIndex):
        result = result.store
    if isinstance(result, StreamingQuery):
        result.awaitTermination()
    elif isinstance(result, DataFrame):
        result.show(truncate=False)
    elif isinstance(result, Store):
        tables = {name: result.folders(name) for name in result.tables}
        print(
            json.dumps(
                {"version": result.version, "tables": tables, **result.properties},
                indent=2,
            )
        )
    else:
        print(result)
