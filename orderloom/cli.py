"""Load, model, test and report on marketplace orders.

The exit status is 1 if a batch wasn't loaded, a test failed or erased rows may still lie in unused
folders, 2 for a wrong call, and else 0.
"""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence
from datetime import datetime

from pyspark.sql import SparkSession

from orderloom.jobs import all_jobs
from orderloom.plans.build import build_models
from orderloom.plans.end_to_end import mirror_database
from orderloom.plans.ingest import load_csv, build_load_report
from orderloom.plans.loading import Loader, get_load_history
from orderloom.plans.publishing import publish_models
from orderloom.plans.retention import erase_buyers
from orderloom.plans.screening import ValidationPolicy, quarantine_rows, reject_batches
from orderloom.plans.setup import reset_warehouse
from orderloom.plans.text_models import build_text_models
from orderloom.plans.text_reload import (
    profile_text_tables,
    reload_as_text,
    get_text_tables,
)
from orderloom.scratch import temporary_results
from orderloom.session import build_session, get_shuffle_partitions
from orderloom.sources.csv_files import MixedInbox
from orderloom.sources.csv_records import read_records
from orderloom.sources.database import URL_CONF_KEY, Database
from orderloom.sources.deliveries import TypedDeliveries
from orderloom.sources.targets import LOADED, LoadTarget, Outcome, WarehouseTarget
from orderloom.sources.warehouse import Warehouse
from orderloom.streaming.runner import Pace

ARGUMENTS = {
    "input": "the folder of deliveries; reports also take a warehouse",
    "warehouse": "the warehouse's location",
    "database": "the name of a database in the session's catalog",
    "query": "a Spark SQL query",
    "job": "a name from `orderloom jobs`",
}


def main(argv: Sequence[str] | None = None) -> int:
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    if arguments.action is _jobs:
        _jobs()
        return 0
    if arguments.action is _run:
        arguments.job, arguments.options = _resolve_job(parser, arguments)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("orderloom").setLevel(logging.INFO)
    spark = build_session()
    with temporary_results(spark):
        return 0 if arguments.action(spark, arguments) else 1


def _setup(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Reset the warehouse to eight empty typed tables."""
    buckets = (
        get_shuffle_partitions(spark)
        if arguments.buckets is None
        else arguments.buckets
    )
    reset_warehouse(spark, arguments.warehouse, buckets)
    return True


def _load(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Validate and upsert the deliveries in a folder."""
    target = WarehouseTarget(Warehouse(spark, arguments.warehouse))
    policy = quarantine_rows if arguments.quarantine else reject_batches
    return _run_load(spark, arguments, target, policy)


def _sync(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Load the deliveries into the configured database, and mirror it in the warehouse."""
    database = Database.configured(spark)
    if database is None:
        raise SystemExit(f"orderloom: set {URL_CONF_KEY} to name the database")
    database.create_tables()
    complete = _run_load(spark, arguments, database, reject_batches)
    mirror_database(database, Warehouse(spark, arguments.warehouse))
    return complete


def _run_load(
    spark: SparkSession,
    arguments: argparse.Namespace,
    target: LoadTarget,
    policy: ValidationPolicy,
) -> bool:
    """Report what is new or wrong with the newest batch: an old failure doesn't fail every run."""
    known = {
        (o.table_name, o.batch_no, o.edition, o.status)
        for o in get_load_history(target)
    }
    try:
        if arguments.typed:
            offered = Loader(
                target, TypedDeliveries(spark, arguments.input), policy
            ).load()
        else:
            offered = load_csv(spark, arguments.input, target, policy)
    except MixedInbox as refusal:
        raise SystemExit(f"orderloom: {refusal}") from refusal
    outcomes = [
        o
        for o in offered
        if (o.table_name, o.batch_no, o.edition, o.status) not in known
        or (o.status != LOADED and o.batch_no == offered[-1].batch_no)
    ]
    if not outcomes:
        print(f"There is no new delivery in {arguments.input}.")
        return bool(known)
    _show_outcomes(spark, outcomes)
    return all(outcome.status == LOADED for outcome in outcomes)


def _history(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Show what became of every batch that the warehouse was offered."""
    _show_outcomes(
        spark, get_load_history(WarehouseTarget(Warehouse(spark, arguments.warehouse)))
    )
    return True


def _show_outcomes(spark: SparkSession, outcomes: list[Outcome]) -> None:
    build_load_report(spark, outcomes, causes=True).show(len(outcomes), truncate=False)


def _reload(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Replace the tables with CSV deliveries, unchecked and as text."""
    warehouse = Warehouse(spark, arguments.warehouse)
    complete = reload_as_text(warehouse, read_records(spark, arguments.input))
    profile_text_tables(warehouse).show(arguments.rows, truncate=False)
    return complete


def _build(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Create the staging and mart views, and run all declared tests."""
    warehouse = Warehouse(spark, arguments.warehouse)
    if get_text_tables(warehouse):
        report = build_text_models(warehouse, arguments.snapshot)
    else:
        report = build_models(spark, warehouse.location, arguments.snapshot)
    report.per_model().show(truncate=False)
    return report.passed


def _publish(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Publish the tables and models as views in a catalog database."""
    publish_models(spark, arguments.warehouse, arguments.database)
    return True


def _erase(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Erase the buyers who haven't bought since a given time, and list the folders to remove."""
    erasure = erase_buyers(spark, arguments.warehouse, arguments.before)
    erasure.buyers.groupBy().sum().show()
    for folder in erasure.leftovers:
        print(folder)
    return not erasure.leftovers


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Query the tables and views of a warehouse."""
    warehouse = Warehouse(spark, arguments.warehouse)
    warehouse.attach()
    for name in warehouse.table_names():
        warehouse.read(name).createOrReplaceTempView(name)
    spark.sql(arguments.query).show(arguments.rows, truncate=False)
    return True


def _unused(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """List the warehouse's data folders that no table uses any more."""
    for folder in Warehouse(spark, arguments.warehouse).unused_folders():
        print(folder)
    return True


def _jobs() -> None:
    """List the jobs that `run` takes."""
    for name, job in all_jobs().items():
        print(f"{name:30}{inspect.getdoc(job).splitlines()[0]}")


def _run(spark: SparkSession, arguments: argparse.Namespace) -> bool:
    """Run one job, and print or write its result."""
    result = arguments.job(spark, arguments.input, **arguments.options)
    if arguments.output:
        result.write.parquet(arguments.output)
    else:
        result.show(arguments.rows)
    return True


def _resolve_job(
    parser: argparse.ArgumentParser, arguments: argparse.Namespace
) -> tuple[Callable, dict]:
    """The job to run and its options. A wrong call ends here, before Spark is started."""
    job = all_jobs().get(arguments.job.rpartition(".")[2])
    if job is None:
        parser.error(f"there is no job {arguments.job}; see `orderloom jobs`")
    accepted = inspect.signature(job).parameters
    options = {}
    if arguments.warehouse:
        if "location" not in accepted:
            parser.error(f"{arguments.job} keeps no tables, so it takes no --warehouse")
        options["location"] = arguments.warehouse
    if arguments.every:
        if "pace" not in accepted or not arguments.warehouse:
            parser.error("--every is for streams, and needs --warehouse")
        options["pace"] = Pace(interval=arguments.every)
    return job, options


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="orderloom", description=__doc__)
    commands = parser.add_subparsers(required=True)

    def command(action: Callable, *positional: str) -> argparse.ArgumentParser:
        sub = commands.add_parser(action.__name__.lstrip("_"), help=action.__doc__)
        sub.set_defaults(action=action)
        for name in positional:
            sub.add_argument(name, help=ARGUMENTS[name])
        return sub

    setup = command(_setup, "warehouse")
    setup.add_argument(
        "--buckets", type=int, help="per table; by default the shuffle partitions"
    )
    load = command(_load, "input", "warehouse")
    load.add_argument(
        "--quarantine", action="store_true", help="set bad rows aside, load the rest"
    )
    for sub in (load, command(_sync, "input", "warehouse")):
        sub.add_argument(
            "--typed", action="store_true", help="read Parquet deliveries, not CSV"
        )
    command(_history, "warehouse")
    reload = command(_reload, "input", "warehouse")
    build = command(_build, "warehouse")
    build.add_argument(
        "--snapshot", action="store_true", help="also store the marts as tables"
    )
    sql = command(_sql, "warehouse", "query")
    command(_publish, "warehouse", "database")
    erase = command(_erase, "warehouse")
    erase.add_argument(
        "--before", required=True, type=datetime.fromisoformat, help="the cutoff"
    )
    command(_unused, "warehouse")
    command(_jobs)
    run = command(_run, "job", "input")
    run.add_argument("--warehouse", help="where a job that stores tables keeps them")
    run.add_argument(
        "--every", help="keep a stream polling at this interval, such as '5 minutes'"
    )
    run.add_argument("--output", help="write the result as Parquet to this new folder")
    for sub in (reload, sql, run):
        sub.add_argument("--rows", type=int, default=50, help="how many rows to print")
    return parser
