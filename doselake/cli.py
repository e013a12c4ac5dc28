"""Run a load or a query from the command line."""

import argparse
import inspect
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if

from doselake import catalog
from doselake.plans.load import load_tree
from doselake.plans.settings import LoadSettings
from doselake.plans.snapshots import take_snapshot
from doselake.session import build_session
from doselake.streaming.arrivals import load_arrivals


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="doselake", description=__doc__)
    subparsers = parser.add_subparsers(required=True)

    load = subparsers.add_parser(
        "load", help="load, report and archive the waiting logs"
    )
    load.add_argument("properties", help="file that names the eight folders")
    load.add_argument(
        "--strict", action="store_true", help="stop instead of refusing faulty logs"
    )
    load.add_argument(
        "--bytes-per-batch", type=int, help="work through a backlog in batches"
    )
    load.set_defaults(run=_run_load)

    snapshot = subparsers.add_parser(
        "snapshot", help="make the tables that the queries read"
    )
    snapshot.add_argument("properties", help="file that names the eight folders")
    snapshot.add_argument("data_dir", help="new folder for the tables")
    snapshot.set_defaults(run=_run_snapshot)

    query = subparsers.add_parser("query", help="run a query on a folder of tables")
    query.add_argument(
        "name", choices=catalog.get_queries(), metavar="name", help="see 'list'"
    )
    query.add_argument("data_dir", help="folder of <table>.parquet files")
    query.add_argument(
        "--save", metavar="FOLDER", help="write the result there as Parquet"
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="list the queries").set_defaults(
        run=_list_queries
    )
    return parser


def _run_load(options: argparse.Namespace) -> None:
    settings = LoadSettings.from_properties(options.properties)
    if options.bytes_per_batch:
        outcomes = load_arrivals(
            build_session(), settings, options.strict, options.bytes_per_batch
        )
    else:
        outcomes = load_tree(build_session(), settings, options.strict)
    _print_outcomes(outcomes)


def _print_outcomes(outcomes: DataFrame) -> None:
    outcomes.groupBy("kind").agg(
        count_if("is_sound").alias("loaded"),
        count_if(~col("is_sound")).alias("refused"),
        F.sum("n_rows").alias("rows"),
        F.sum("n_empty").alias("empty_slots"),
    ).orderBy("kind").show()
    for row in outcomes.where(~col("is_sound")).toLocalIterator():
        print(f"refused {row.file_path}: {', '.join(row.defects)}")


def _run_snapshot(options: argparse.Namespace) -> None:
    settings = LoadSettings.from_properties(options.properties)
    take_snapshot(build_session(), settings, options.data_dir)


def _run_query(options: argparse.Namespace) -> None:
    result_df = catalog.get_queries()[options.name](build_session(), options.data_dir)
    if options.save:
        result_df.write.parquet(options.save)
    else:
        result_df.show(truncate=60)


def _list_queries(_: argparse.Namespace) -> None:
    for name, query in catalog.get_queries().items():
        print(f"{name:28} {inspect.getdoc(query).splitlines()[0]}")


def main(argv: Sequence[str] | None = None) -> None:
    """Parse ``argv`` (the process arguments by default) and run the selected subcommand."""
    logging.basicConfig(format="%(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    options = _build_parser().parse_args(argv)
    options.run(options)
