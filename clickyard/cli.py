"""Command-line interface: run a built-in job, or generate, stream and maintain your own data."""

import argparse
import inspect
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from clickyard import folders
from clickyard.functions.events import FEED_END, FEED_START, MAX_PRICE
from clickyard.plans import (
    feed,
    layout,
    messages,
    numbering,
    profiling,
    reuse,
    runs,
    streams,
)
from clickyard.plans.upkeep import (
    backfill_numbers,
    merge_late_events,
    build_file_inventory,
)
from clickyard.session import build_session, session_settings, get_shuffle_settings
from clickyard.sinks.maintenance import compact_table
from clickyard.sinks.swap import changes_path
from clickyard.sources.tables import JSON_MESSAGES, SHOP_EVENTS, stream_files
from clickyard.streaming.generator import start_generator
from clickyard.streaming.ingest import ingest_feed
from clickyard.streaming.views import VIEWS
from clickyard.workspace import new_temp_path, scratch_space

_EVERY_HELP = 'keep running, with an interval such as "5 seconds"'
_JOB_DIR_HELP = "the job's folder; an existing one is resumed"


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the public ``(spark, data_dir)`` functions in :mod:`clickyard.plans`, by name."""
    return {
        name: function
        for module in (
            feed,
            streams,
            numbering,
            messages,
            layout,
            reuse,
            profiling,
            runs,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and _get_parameter_names(function)[:2] == ["spark", "data_dir"]
    }


def main(argv: Sequence[str] | None = None, spark: SparkSession | None = None) -> None:
    parser = _build_parser()
    args = parser.parse_args(argv)
    if args.command == "list":
        for name, job in discover_jobs().items():
            print(f"{name:28}{job.__doc__.splitlines()[0]}")
        return
    if (
        args.command == "run"
        and args.output
        and "output_dir" not in _get_parameter_names(discover_jobs()[args.job])
    ):
        parser.error(f"{args.job} stores nothing, so it takes no --output")
    args.action(spark or build_session(), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="clickyard", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    subparsers.add_parser("list", help="name and describe the ready-made jobs")

    run = subparsers.add_parser(
        "run", help="run a ready-made job over a folder of tables"
    )
    run.add_argument("job", choices=discover_jobs(), metavar="JOB")
    run.add_argument("data_dir", help="the folder that holds the tables")
    run.add_argument(
        "--output", help="where a job that stores data keeps it; dropped if left out"
    )
    run.add_argument(
        "--result", help="a new folder for the job's result; shown if left out"
    )
    run.set_defaults(action=_run_job)

    generate = subparsers.add_parser("generate", help="write a synthetic text feed")
    generate.add_argument("path", help="the folder to write")
    generate.add_argument(
        "--count", type=int, required=True, help="events in all, or per interval"
    )
    generate.add_argument("--every", help=_EVERY_HELP)
    generate.add_argument("--start", type=datetime.fromisoformat, default=FEED_START)
    generate.add_argument("--end", type=datetime.fromisoformat, default=FEED_END)
    generate.add_argument("--max-price", type=float, default=MAX_PRICE)
    generate.add_argument("--seed", type=int, default=0)
    generate.set_defaults(action=_generate)

    ingest = subparsers.add_parser(
        "ingest", help="stream feed lines into events and a quarantine"
    )
    ingest.add_argument("source", help="the folder in which the feed's files arrive")
    ingest.add_argument("output", help=_JOB_DIR_HELP)
    ingest.add_argument(
        "--text", action="store_true", help="the files are text, not Parquet"
    )
    ingest.add_argument("--every", help=_EVERY_HELP)
    ingest.add_argument(
        "--show", type=int, default=0, help="print so many events of each batch"
    )
    ingest.set_defaults(action=_ingest)

    view = subparsers.add_parser(
        "view", help="keep an aggregate of a stream up to date"
    )
    view.add_argument("view", choices=VIEWS)
    view.add_argument("source", help="the folder in which Parquet files arrive")
    view.add_argument("output", help=_JOB_DIR_HELP)
    view.add_argument("--every", help=_EVERY_HELP)
    view.set_defaults(action=_show_view)

    files = subparsers.add_parser(
        "files", help="count all files of folders and tell what they cost"
    )
    files.add_argument("paths", nargs="+", metavar="path")
    files.add_argument(
        "--listing", help="where to keep the list of files; dropped if left out"
    )
    files.set_defaults(action=_show_file_inventory)

    compact = subparsers.add_parser(
        "compact", help="merge the small files of a partitioned table"
    )
    compact.add_argument("table")
    compact.add_argument("key", help="the table's partition column")
    compact.set_defaults(action=_compact)

    merge = subparsers.add_parser(
        "merge", help="add new events to a table stored by event day"
    )
    merge.add_argument("delivery", help="Parquet with the columns of shop_events")
    merge.add_argument("table", help="the table's folder; a missing one is begun")
    merge.set_defaults(action=_merge)

    backfill = subparsers.add_parser(
        "backfill", help="restore the numbers that 32 bits have lost"
    )
    backfill.add_argument("messages", help="Parquet with the columns of json_messages")
    backfill.add_argument(
        "table", help="the table by arrival_day that was loaded from them"
    )
    backfill.set_defaults(action=_backfill)

    for rewrite_parser in (compact, merge, backfill):
        rewrite_parser.add_argument(
            "--files-per-folder", type=int, default=1, help="one task each"
        )
    return parser


def _run_job(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {"output_dir": args.output} if args.output else {}
    with _batch_context(spark, args.data_dir):
        result_df = discover_jobs()[args.job](spark, args.data_dir, **options)
        if args.result:
            result_df.write.parquet(args.result)
        else:
            result_df.show(truncate=False)


def _generate(spark: SparkSession, args: argparse.Namespace) -> None:
    options = {
        "start": args.start,
        "end": args.end,
        "max_price": args.max_price,
        "seed": args.seed,
    }
    if args.every:
        start_generator(
            spark, args.path, args.count, args.every, **options
        ).awaitTermination()
    else:
        feed.generate_feed(spark, args.path, args.count, **options)


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    query = ingest_feed(
        spark, args.source, args.output, args.text, args.every, show_rows=args.show
    )
    query.awaitTermination()


def _show_view(spark: SparkSession, args: argparse.Namespace) -> None:
    view = VIEWS[args.view]
    stream_df = stream_files(spark, args.source, view.source.schema)
    view.start(stream_df, args.output, args.every).awaitTermination()
    view.read(spark, args.output).show(truncate=False)


def _show_file_inventory(spark: SparkSession, args: argparse.Namespace) -> None:
    with scratch_space(spark):
        listing_path = args.listing or new_temp_path(spark, "listing")
        build_file_inventory(spark, args.paths, listing_path).show(
            len(args.paths), truncate=False
        )


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    with _batch_context(spark, args.table):
        num_compacted = compact_table(
            spark, args.table, args.key, args.files_per_folder
        )
    print(
        f"compacted {num_compacted} folders; their old files are in {changes_path(args.table)}"
    )


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    incoming_df = spark.read.schema(SHOP_EVENTS.schema).parquet(args.delivery)
    with _batch_context(spark, args.delivery):
        daily_summary_df = merge_late_events(
            incoming_df, args.table, args.files_per_folder
        )
        daily_summary_df.filter("rows_added > 0").show(truncate=False)


def _backfill(spark: SparkSession, args: argparse.Namespace) -> None:
    messages_df = spark.read.schema(JSON_MESSAGES.schema).parquet(args.messages)
    with _batch_context(spark, args.table):
        backfill_numbers(messages_df, args.table, args.files_per_folder).show(
            truncate=False
        )


@contextmanager
def _batch_context(spark: SparkSession, path: str) -> Iterator[None]:
    """Tune shuffle settings to a batch command's input size and clean up scratch data on exit."""
    settings = get_shuffle_settings(spark, folders.size_in_bytes(spark, path))
    with session_settings(spark, settings), scratch_space(spark):
        yield


def _get_parameter_names(function: Callable) -> list[str]:
    return list(inspect.signature(function).parameters)
