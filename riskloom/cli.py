"""Command-line interface: ``python -m riskloom <command>``."""

from __future__ import annotations

import argparse
import inspect
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.operators.segments import DEFAULT_K, DEFAULT_SEED, SegmentModel
from riskloom.period import Period
from riskloom.plans.allocation import queries as allocation_queries
from riskloom.plans.credit import cleaning
from riskloom.plans.credit import queries as credit_queries
from riskloom.plans.credit.segmentation import Segmentation
from riskloom.plans.exposure import queries as exposure_queries
from riskloom.plans.exposure.jobs import EXPOSURE_JOBS
from riskloom.plans.market import queries as market_queries
from riskloom.plans.market.stored_panels import store_panels
from riskloom.plans.portfolios import queries as portfolio_queries
from riskloom.plans.portfolios.positions import POSITION_ANALYSIS
from riskloom.plans.upkeep import queries as upkeep_queries
from riskloom.plans.upkeep.restartable import (
    backfill_steps,
    full_update_steps,
    run_steps,
)
from riskloom.plans.upkeep.tasks import TASKS, Outcome, Request, run_task
from riskloom.plans.upkeep.withdrawals import withdraw
from riskloom.session import build_session
from riskloom.sources.customer_csv import DEFAULT_INDEX, read_customers
from riskloom.sources.feeds import Feeds
from riskloom.sources.panel_store import PanelStore, estimate_bucket_count
from riskloom.sources.store import DEFAULT_FILE_ROWS, Store
from riskloom.sources.tables import INDUSTRY_MEMBERS
from riskloom.streaming.jobs import STREAMS, run_stream

QUERY_MODULES = (
    exposure_queries,
    allocation_queries,
    portfolio_queries,
    market_queries,
    upkeep_queries,
    credit_queries,
)
QUERIES: dict[str, Callable[[SparkSession, str], DataFrame]] = {
    name: function
    for module in QUERY_MODULES
    for name, function in inspect.getmembers(module, inspect.isfunction)
    if function.__module__ == module.__name__ and not name.startswith("_")
}
_BACKFILL_JOBS = {job.table.name: job for job in (*EXPOSURE_JOBS, POSITION_ANALYSIS)}


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("riskloom").setLevel(logging.INFO)
    result = args.run(SparkSession.getActiveSession() or build_session(), args)
    print(result.message)
    return 0 if result.success else 1


def _task(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Run one refresh or analysis for a user's portfolios."""
    request = Request(args.code, args.user, args.begin, args.end)
    store = _store(spark, args)
    return run_task(request, Feeds(spark, args.feeds), store, args.from_store)


def _full_update(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Load all input tables and build all result tables."""
    store = _store(spark, args)
    steps = full_update_steps(Feeds(spark, args.feeds), store, args.begin, args.end)
    return _summarize_steps(run_steps(steps, store, args.run_id, args.stop_after))


def _backfill(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Backfill one result table for every month that has holdings."""
    store = _store(spark, args)
    steps = backfill_steps(_BACKFILL_JOBS[args.table], Feeds(spark, args.feeds), store)
    return _summarize_steps(run_steps(steps, store, args.run_id, args.stop_after))


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Delete stored positions that were sent in error and recompute downstream results."""
    withdraw(_store(spark, args), spark.read.parquet(args.input))
    return Outcome(True, f"applied the withdrawals in {args.input}")


def _store_panels(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Write the quote, valuation and style panels for a date range, bucketed for joins."""
    panel_store = PanelStore(spark, args.output, args.buckets)
    store_panels(
        Feeds(spark, args.feeds), panel_store, Period.parse(args.begin, args.end)
    )
    return Outcome(True, args.output)


def _stream(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Start or resume a streaming job."""
    store = _store(spark, args)
    options = {"every": args.every}
    if args.name == "industry_concentration":
        options["memberships"] = store.read(INDUSTRY_MEMBERS)
        if options["memberships"].isEmpty():
            return Outcome(
                False, f"{args.name} needs {INDUSTRY_MEMBERS.name} in the store"
            )
    if args.name == "customer_scoring":
        if not args.model:
            return Outcome(False, f"{args.name} needs --model")
        options["model"] = SegmentModel.load(spark, args.model)
    run_stream(args.name, args.inboxes, store, **options)
    return Outcome(True, f"{args.name} has caught up")


def _query(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Write the result of one query to a new Parquet folder."""
    QUERIES[args.name](spark, args.feeds).write.parquet(args.output)
    return Outcome(True, args.output)


def _clean_customers(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Write the three cleaned copies of a GB18030 customer file."""
    return Outcome(
        True, cleaning.clean_file(spark, args.input, args.output, args.index)
    )


def _segment_customers(spark: SparkSession, args: argparse.Namespace) -> Outcome:
    """Segment the customers of a GB18030 file by history, economic and income risk."""
    customers_df = read_customers(spark, args.input)
    if args.cleaned:
        customers_df = customers_df.filter(cleaning.passes_all_rules())
    segmentation = Segmentation.fit(customers_df, k=args.k, seed=args.seed)
    if args.save_models:
        for name, model in segmentation.models.items():
            model.save(spark, f"{args.save_models}/{name}")
    return Outcome(True, segmentation.publish(args.output))


def _store(spark: SparkSession, args: argparse.Namespace) -> Store:
    return Store(spark, args.store, args.grain, args.file_rows)


def _summarize_steps(executed: Sequence[str]) -> Outcome:
    return Outcome(
        True, f"ran {', '.join(executed)}" if executed else "nothing was left to run"
    )


def _build_parser() -> argparse.ArgumentParser:
    feeds, store, dates, resumable, customers, output = (
        argparse.ArgumentParser(add_help=False) for _ in range(6)
    )
    feeds.add_argument("--feeds", required=True, help="the folder of raw tables")
    store.add_argument("--store", required=True, help="the folder of stored tables")
    store.add_argument(
        "--grain", default="month", choices=["month", "day"], help="its partitions"
    )
    store.add_argument(
        "--file-rows", type=int, default=DEFAULT_FILE_ROWS, help="most rows a file"
    )
    dates.add_argument("--begin", required=True, metavar="YYYYMMDD")
    dates.add_argument("--end", required=True, metavar="YYYYMMDD")
    resumable.add_argument(
        "--run-id", required=True, help="give the same one again to resume"
    )
    resumable.add_argument("--stop-after", metavar="STEP")
    customers.add_argument(
        "--input", required=True, help="a CSV file, or a folder of them"
    )
    output.add_argument("--output", required=True)

    parser = argparse.ArgumentParser(prog="riskloom")
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(name: str, handler: Callable, *parents: argparse.ArgumentParser):
        subparser = subparsers.add_parser(
            name, parents=parents, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        return subparser

    task = add_command("task", _task, feeds, store, dates)
    task.add_argument("code", help=", ".join(TASKS))
    task.add_argument("--user", required=True, help="whose portfolios to process")
    task.add_argument(
        "--from-store", action="store_true", help="analyse the stored input tables"
    )
    add_command("full-update", _full_update, feeds, store, dates, resumable)
    backfill = add_command("backfill", _backfill, feeds, store, resumable)
    backfill.add_argument("table", choices=_BACKFILL_JOBS)
    withdrawal = add_command("withdraw", _withdraw, store)
    withdrawal.add_argument(
        "--input", required=True, help="Parquet with the keys and a load_id"
    )
    panels = add_command("store-panels", _store_panels, feeds, dates, output)
    panels.add_argument(
        "--buckets", type=int, default=estimate_bucket_count(0), help="for a new folder"
    )
    stream = add_command("stream", _stream, store)
    stream.add_argument("name", choices=STREAMS)
    stream.add_argument(
        "--inboxes", required=True, help="holds a folder of files per table"
    )
    stream.add_argument(
        "--every", metavar="INTERVAL", help="keep running, e.g. '1 minute'"
    )
    stream.add_argument("--model", help="a saved model, for customer_scoring")
    query = add_command("query", _query, feeds, output)
    query.add_argument("name", choices=QUERIES, metavar="NAME", help=", ".join(QUERIES))
    clean = add_command("clean-customers", _clean_customers, customers, output)
    clean.add_argument(
        "--index", default=DEFAULT_INDEX, help="the id column to keep or to add"
    )
    segment = add_command("segment-customers", _segment_customers, customers, output)
    segment.add_argument(
        "--cleaned", action="store_true", help="apply all cleaning rules first"
    )
    segment.add_argument(
        "-k", type=int, default=DEFAULT_K, help="clusters per segmentation"
    )
    segment.add_argument("--seed", type=int, default=DEFAULT_SEED)
    segment.add_argument(
        "--save-models", metavar="FOLDER", help="keep the models for scoring"
    )
    return parser
