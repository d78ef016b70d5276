"""The command line. Every folder may be a path or a URI, and the exit code is 1 if a job failed."""

from __future__ import annotations

import argparse
import dataclasses
import inspect
import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakedock.catalog import (
    CATALOG_COLUMNS,
    CATALOG_FILE,
    INVALID,
    QUARANTINE,
    RAW,
    VALID,
)
from lakedock.functions.rules import required
from lakedock.operators.batches import BatchLimits
from lakedock.plans.batch import ingest_batch, preview_launch
from lakedock.plans.changes import changes_since
from lakedock.plans.cleanup import clean_lake, stale_work_folders
from lakedock.plans.deliveries import read_zone
from lakedock.plans.evolving import ALL_FILES_FEED, EvolvingTable
from lakedock.plans.lake import Lake
from lakedock.plans.replay import replay_archive
from lakedock.plans.restore import lake_versions, restore_lake
from lakedock.plans.rule_change import change_rule, roll_back
from lakedock.plans.run import LOG_FORMAT, log
from lakedock.plans.single_file import convert, ingest_file, ingest_file_flagged
from lakedock.plans.small_files import TARGET_BYTES, compact_lake
from lakedock.plans.snapshot import write_snapshot
from lakedock.plans.transfer import transfer_archive
from lakedock.plans.withdrawal import withdraw
from lakedock.queries import get_table_queries
from lakedock.session import Scratch, session_builder
from lakedock.sources import storage
from lakedock.sources.feeds import CATALOG_FEED, SPREADSHEET_FEED, Feed
from lakedock.sources.readers import create_small_df
from lakedock.sources.sinks import PARALLEL_LAYOUT, SINGLE_FILE_LAYOUT, write_parquet
from lakedock.sources.tables import read_table
from lakedock.streaming import counts, live_catalog, notices, run_monitor
from lakedock.streaming.ingest import STREAMED_FEED, start_ingest
from lakedock.streaming.runner import read_table_stream, await_termination

_ZONES = ("ingress", "raw", "valid", "invalid", "archive")

# For each job that follows arriving rows: the table whose rows it reads, and how to start it.
_STREAMING_JOBS = {
    "hourly-counts": ("catalog_rows", counts.start_hourly_counts),
    "rule-violations": ("catalog_rows", counts.start_rule_violations),
    "live-catalog": ("catalog_rows", live_catalog.start_live_catalog),
    "reject-notices": ("catalog_rows", notices.start_reject_notices),
    "run-monitor": ("run_events", run_monitor.start_run_monitor),
}


def _lake(args: argparse.Namespace) -> Lake:
    elsewhere = {
        field.name: getattr(args, field.name) for field in dataclasses.fields(Lake)
    }
    return dataclasses.replace(
        Lake.under(args.lake),
        **{name: path for name, path in elsewhere.items() if path},
    )


def _feed(args: argparse.Namespace, default: Feed) -> Feed:
    default = SPREADSHEET_FEED if args.spreadsheet else default
    return dataclasses.replace(
        default,
        columns=tuple(args.columns),
        required=tuple(args.required),
        pattern=args.pattern or default.pattern,
    )


def _ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest one file: copy it to Parquet, publish its valid and invalid rows, archive it."""
    lake = Lake(*(getattr(args, zone) for zone in _ZONES), audit=args.audit)
    rule = required(*args.required)
    if args.flagged:
        n_files = 1 if args.single_file else None
        ingest_file_flagged(
            spark,
            lake,
            args.source,
            args.flagged,
            args.file_name,
            rule=rule,
            n_files=n_files,
        )
    else:
        ingest_file(
            spark,
            lake,
            args.source,
            args.file_name,
            rule=rule,
            single_file=args.single_file,
        )


def _convert(spark: SparkSession, args: argparse.Namespace) -> None:
    """Copy a CSV file to Parquet, every column as text."""
    convert(
        spark,
        args.csv,
        args.parquet,
        SINGLE_FILE_LAYOUT if args.single_file else PARALLEL_LAYOUT,
    )


def _pending(spark: SparkSession, args: argparse.Namespace) -> None:
    """Show how many waiting files a launch would take, skip and refuse, without changing anything."""
    files = preview_launch(spark, _lake(args), _feed(args, CATALOG_FEED))
    files.groupBy("status").agg(
        count("*").alias("n_files"), F.sum("n_bytes").alias("n_bytes")
    ).show()


def _batch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest every waiting file of every source that is not archived yet."""
    limits = {"bytes_per_batch": args.batch_bytes, "files_per_batch": args.batch_files}
    ingest_batch(spark, _lake(args), _feed(args, CATALOG_FEED), **limits)


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Ingest and archive files as they arrive, each exactly once."""
    options = {
        "every": args.every,
        "max_bytes_per_batch": args.batch_bytes,
        "max_files_per_batch": args.batch_files,
    }
    lake = _lake(args)
    feed = _feed(args, STREAMED_FEED)
    await_termination(
        spark,
        start_ingest(
            spark,
            lake,
            args.checkpoint,
            feed,
            compact_every=args.compact_every,
            **options,
        ),
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add a folder's new deliveries to a table that gains a column for every new name in their headers."""
    feed = dataclasses.replace(
        ALL_FILES_FEED,
        spreadsheet=args.spreadsheet,
        pattern=args.pattern or ALL_FILES_FEED.pattern,
    )
    EvolvingTable(args.table).load(
        spark, args.folder, None, feed, BatchLimits(args.batch_bytes, args.batch_files)
    )


def _files(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the data files that make up a zone, for other tools to read."""
    for path in sorted(
        read_zone(spark, _lake(args), args.zone, version=args.version).inputFiles()
    ):
        print(path)


def _change_rule(spark: SparkSession, args: argparse.Namespace) -> None:
    """Split the published deliveries of a period anew, by other required columns."""
    change_rule(
        spark,
        _lake(args),
        args.name,
        args.required,
        args.since,
        args.until,
        _feed(args, CATALOG_FEED),
    )


def _roll_back(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a change of rule back."""
    roll_back(spark, _lake(args), args.name, _feed(args, CATALOG_FEED))


def _withdraw(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take deliveries of a source out of every zone."""
    deliveries = create_small_df(
        spark,
        [(args.source, name) for name in args.names],
        "source string, file_name string",
    )
    withdraw(deliveries, _lake(args), args.reason, _feed(args, CATALOG_FEED))


def _compact(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the small data files of every zone."""
    compact_lake(
        spark, _lake(args), _feed(args, CATALOG_FEED), target_bytes=args.target_bytes
    )


def _changes(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a lake's version, and then the deliveries that have changed after an earlier one."""
    with Scratch(spark):
        changes = changes_since(spark, _lake(args), args.since)
        print(changes.version)
        for delivery in changes.deliveries.toLocalIterator():
            print(*delivery, sep="\t")


def _versions(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print a lake's recent versions: number, time, data files, and whether all of those are still stored."""
    for version in lake_versions(spark, _lake(args)):
        print(*version, sep="\t")


def _restore(spark: SparkSession, args: argparse.Namespace) -> None:
    """Make a lake hold again what it held at an earlier version."""
    restore_lake(spark, _lake(args), args.version)


def _transfer(spark: SparkSession, args: argparse.Namespace) -> None:
    """Move an archive to another file system, verifying each copy and never overwriting."""
    transfer_archive(spark, args.old, args.new, args.originals).groupBy(
        "outcome"
    ).count().show()


def _replay(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rebuild from the archive the outputs that have been lost."""
    replay_archive(spark, _lake(args), _feed(args, CATALOG_FEED)).groupBy(
        "action"
    ).count().show()


def _cleanup(spark: SparkSession, args: argparse.Namespace) -> None:
    """Erase what stopped runs left of deliveries before a day or time."""
    report = clean_lake(
        spark, _lake(args), args.cutoff, args.intermediate, _feed(args, CATALOG_FEED)
    )
    report.groupBy("state").count().show()


def _leftovers(spark: SparkSession, args: argparse.Namespace) -> None:
    """Print the folders of intermediate tables in which nothing has changed since a day or time."""
    with Scratch(spark):
        for folder in stale_work_folders(spark, args.cutoff).toLocalIterator():
            print(*folder, sep="\t")


def _snapshot(spark: SparkSession, args: argparse.Namespace) -> None:
    """Describe a lake as the tables that the queries read."""
    write_snapshot(spark, _lake(args), args.tables, args.logs)


def _follow(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table up to date from Parquet files of raw rows or audit events as they land."""
    table, start = _STREAMING_JOBS[args.job]
    inputs = [
        read_table_stream(
            spark,
            args.landing,
            table,
            move_to=args.move_to,
            max_age_days=args.max_age_days,
        )
    ]
    if start is counts.start_rule_violations:
        if not args.tables:
            raise ValueError(
                "This job needs --tables, the folder that holds feed_rules"
            )
        inputs.append(read_table(spark, args.tables, "feed_rules"))
    await_termination(spark, start(*inputs, args.output, args.checkpoint, args.every))


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a report or a publishing job over a folder of tables."""
    query = get_table_queries()[args.name]
    if args.output and "output" not in inspect.signature(query).parameters:
        raise ValueError(
            f"{args.name} writes nothing of its own; use --result to keep what it returns"
        )
    if args.result:
        storage.require_outside_output(spark, args.tables, args.result)
    result = query(
        spark, args.tables, **({"output": args.output} if args.output else {})
    )
    if args.result:
        write_parquet(result, args.result)
    else:
        result.show(truncate=40)


def _get_help_summary(function: Callable) -> str:
    return inspect.getdoc(function).splitlines()[0].replace("``", "").replace("%", "%%")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="lakedock", description=__doc__)
    parser.add_argument("--log-file", help="append the log to this local file as well")
    commands = parser.add_subparsers(required=True, metavar="COMMAND")

    def command(
        run: Callable, *positionals: str, **options: object
    ) -> argparse.ArgumentParser:
        spelled = run.__name__.lstrip("_").replace("_", "-")
        sub = commands.add_parser(
            spelled,
            help=_get_help_summary(run),
            description=_get_help_summary(run),
            **options,
        )
        sub.set_defaults(run=run)
        for name in positionals:
            sub.add_argument(name)
        return sub

    ingest = command(_ingest, "source", *_ZONES)
    ingest.add_argument(
        "--file-name",
        default=CATALOG_FILE,
        help="the file in ingress (default: %(default)s)",
    )
    ingest.add_argument(
        "--flagged",
        metavar="FOLDER",
        help="publish one dataset with a folder per flag here instead",
    )
    ingest.add_argument(
        "--audit", metavar="FOLDER", help="append each stage's outcome to this table"
    )
    conversion = command(_convert, "csv", "parquet")
    batch = command(_batch, "lake")
    stream = command(_stream, "lake", "checkpoint")
    stream.add_argument(
        "--compact-every",
        type=int,
        metavar="BATCHES",
        help="merge the small data files so often",
    )
    replay = command(_replay, "lake")
    cleanup = command(_cleanup, "lake", "cutoff")
    cleanup.add_argument(
        "--intermediate",
        metavar="FOLDER",
        help="a zone of raw rows that runs have left",
    )
    command(_leftovers, "cutoff")
    pending = command(_pending, "lake")
    load = command(_load, "folder", "table")
    files = command(_files, "lake")
    files.add_argument("zone", choices=(RAW, VALID, INVALID, QUARANTINE))
    files.add_argument("--version", type=int, help="default: the latest")
    versions = command(_versions, "lake")
    restore = command(_restore, "lake")
    restore.add_argument("version", type=int)
    rule_change = command(_change_rule, "lake", "name")
    rollback = command(_roll_back, "lake", "name")
    rule_change.add_argument(
        "--since", metavar="TIME", help="take the deliveries from this day or time on"
    )
    rule_change.add_argument(
        "--until", metavar="TIME", help="take the deliveries before this day or time"
    )
    withdrawal = command(_withdraw, "lake", "source")
    withdrawal.add_argument("names", nargs="+", metavar="file_name")
    withdrawal.add_argument("--reason", required=True, help="kept in the manifest")
    compact = command(_compact, "lake")
    changes = command(_changes, "lake")
    compact.add_argument(
        "--target-bytes",
        type=int,
        default=TARGET_BYTES,
        help="the size of a merged file",
    )
    changes.add_argument(
        "--since",
        type=int,
        default=0,
        metavar="VERSION",
        help="default: from the beginning",
    )
    transfer = command(_transfer, "old", "new")
    transfer.add_argument(
        "--originals",
        metavar="FOLDER",
        help="keeps the copied files; default: <old>-originals",
    )
    snapshot = command(_snapshot, "lake", "tables")
    snapshot.add_argument("--logs", help="a log file, or a folder of them")

    follow = command(_follow)
    follow.add_argument("job", choices=_STREAMING_JOBS)
    for name in ("landing", "output", "checkpoint"):
        follow.add_argument(name)
    follow.add_argument(
        "--tables", metavar="FOLDER", help="where feed_rules lies, for rule-violations"
    )
    follow.add_argument(
        "--move-to",
        metavar="FOLDER",
        help="move finished files here, so that they are listed no more",
    )
    follow.add_argument(
        "--max-age-days", type=int, default=36_500, help="forget and skip older files"
    )

    queries = dict(sorted(get_table_queries().items()))
    listing = "\n".join(
        f"  {name}\n      {_get_help_summary(query)}" for name, query in queries.items()
    )
    query = command(
        _query,
        epilog=f"queries:\n{listing}",
        formatter_class=argparse.RawDescriptionHelpFormatter,
    )
    query.add_argument("name", choices=queries, metavar="name")
    query.add_argument("tables")
    query.add_argument(
        "--output", metavar="FOLDER", help="where a job that writes puts its datasets"
    )
    query.add_argument(
        "--result",
        metavar="FOLDER",
        help="store the result as Parquet instead of showing its start",
    )

    for sub in (ingest, conversion):
        sub.add_argument(
            "--single-file",
            action="store_true",
            help="write each output as one part file",
        )
    with_feed = (
        pending,
        batch,
        stream,
        replay,
        cleanup,
        rule_change,
        rollback,
        withdrawal,
        compact,
    )
    for sub in (ingest, *with_feed):
        sub.add_argument(
            "--required",
            nargs="+",
            default=["image"],
            metavar="COLUMN",
            help="must not be null",
        )
    for sub in with_feed:
        sub.add_argument(
            "--columns",
            nargs="+",
            default=CATALOG_COLUMNS,
            metavar="COLUMN",
            help="columns to publish",
        )
    for sub in (*with_feed, load):
        sub.add_argument(
            "--spreadsheet",
            action="store_true",
            help="quotes are doubled and values may span lines",
        )
        sub.add_argument(
            "--pattern", help="the file names to take, with * and ? as wildcards"
        )
    for sub in (batch, stream, load):
        sub.add_argument(
            "--batch-bytes",
            type=int,
            default=BatchLimits.n_bytes,
            help="the most bytes of a batch",
        )
        sub.add_argument(
            "--batch-files",
            type=int,
            default=BatchLimits.n_files,
            help="the most files of a batch",
        )
    for sub in (*with_feed, files, changes, versions, restore, snapshot):
        for field in dataclasses.fields(Lake):
            sub.add_argument(
                f"--{field.name}",
                metavar="FOLDER",
                help=f"default: <lake>/{field.name}",
            )
    for sub in (stream, follow):
        sub.add_argument(
            "--every",
            metavar="INTERVAL",
            help='keep running, e.g. "1 minute"; default: catch up and end',
        )
    return parser


@contextmanager
def _configure_logging(log_file: str | None) -> Iterator[None]:
    handlers = [
        logging.StreamHandler(),
        *([logging.FileHandler(log_file, encoding="utf-8")] if log_file else []),
    ]
    log.setLevel(logging.INFO)
    for handler in handlers:
        handler.setFormatter(logging.Formatter(LOG_FORMAT))
        log.addHandler(handler)
    try:
        yield
    finally:
        for handler in handlers:
            log.removeHandler(handler)
            handler.close()


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    with _configure_logging(args.log_file):
        try:
            args.run(session_builder().getOrCreate(), args)
        except Exception as error:
            log.critical("%s: %s", type(error).__name__, error)
            return 1
    return 0
