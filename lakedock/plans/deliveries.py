"""Publish deliveries in bulk, replacing their previous output, and read published records.

Batch ingestion, streaming, corrections and repairs share these steps: write the raw copy, split it into valid and
invalid rows, and commit once to the manifest. Data rows are never shuffled between ingress and the zones, and a
large file is processed by one task per input split.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_list,
    concat,
    count,
    count_if,
    lit,
    sort_array,
    struct,
    when,
)

from lakedock.catalog import (
    DELIVERY_KEY,
    FAILED,
    INVALID,
    OK,
    QUARANTINE,
    RAW,
    SKIPPED,
    VALID,
)
from lakedock.functions.hashes import checksum
from lakedock.functions.rules import validity_counts
from lakedock.functions.text import column
from lakedock.operators.reconcile import ReconciliationError
from lakedock.operators.split import union_with_flag, split
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import (
    Transaction,
    Manifest,
    DeliverySelection,
    new_entry_columns,
)
from lakedock.plans.run import Run, log, log_success
from lakedock.session import (
    Scratch,
    materialize_with_metrics,
    use_default_conf,
    side_by_side,
    new_work_folder,
)
from lakedock.sources import zones
from lakedock.sources.feeds import CATALOG_FEED, Feed, scan_feed_rows
from lakedock.sources.files import inspect_files
from lakedock.sources.records import ScanResult
from lakedock.sources.sinks import write_parquet

# With Spark's default 4 MB open cost, many small files inflate the split size until one task gets all large files.
_FILE_OPEN_COST = "256KB"

_DELIVERY_COLUMNS = list(DELIVERY_KEY)
_COUNT_COLUMN_BY_STAGE = {RAW: "n_rows", VALID: "n_valid", INVALID: "n_invalid"}
_MAX_LOGGED_REJECTIONS = 20


@dataclass(frozen=True)
class _ExpectedCounts:
    """Raw, valid and invalid row counts per delivery, and the expected totals for each stage's write."""

    deliveries: DataFrame
    totals: dict


class RawCopy(NamedTuple):
    """Stored raw rows with their target part IDs and, if the rows were just written, the observed write metrics."""

    rows: DataFrame
    tally: Observation | None = None


def classify_files(files: DataFrame, feed: Feed, archive: str) -> DataFrame:
    """Run ``inspect_files`` on ``files`` and add each file's ingestion ``status``, with the reason in ``detail``."""
    detail = when(col("archived"), "name found in the archive").otherwise(
        feed.refusal()
    )
    status = (
        when(col("archived"), SKIPPED)
        .when(col("detail").isNotNull(), FAILED)
        .otherwise(OK)
    )
    return (
        inspect_files(files, archive, feed.block_bytes)
        .withColumn("detail", detail)
        .withColumn("status", status)
    )


def validate_files(
    run: Run, files: DataFrame, feed: Feed, archive: str, **extra_metrics: Column
) -> tuple[DataFrame, dict]:
    """Check ``files`` against the archive and the feed before anything is written, and report the outcome.

    Returns the output of ``classify_files``, and the file count per status along with ``extra_metrics``.
    """
    status_counts = {
        status: count_if(col("status") == status) for status in (OK, SKIPPED, FAILED)
    }
    files, metrics = materialize_with_metrics(
        classify_files(files, feed, archive).hint("rebalance"),
        "guard",
        **status_counts,
        **extra_metrics,
    )
    if any(metrics[status] for status in status_counts):
        run.audit(files, "guard", col("status"), detail=col("detail"))
    log.info(
        "guard: %(ok)d files taken, %(skipped)d already archived, %(failed)d refused",
        metrics,
    )
    if metrics[FAILED]:
        _report_rejections(
            run, files.filter(col("status") == FAILED).select(*DELIVERY_KEY, "detail")
        )
    return files, metrics


def _report_rejections(run: Run, rejected_files: DataFrame) -> None:
    """Log the first few rejected files and where to find the full list: the audit table, or else a new table."""
    folder = run.audit_folder
    if folder is None:
        folder = new_work_folder(
            rejected_files.sparkSession, f"refusals-of-{run.run_id}"
        )
        write_parquet(rejected_files, folder)
    for file in rejected_files.take(_MAX_LOGGED_REJECTIONS):
        log.warning("refused %s/%s: %s", *file)
    log.warning("all refused files are listed in %s", folder)


def report_failures(run: Run, stage: str, failed: DataFrame) -> None:
    """Audit and log deliveries that passed validation but later failed individually, with the reason in ``detail``."""
    run.audit(failed, stage, FAILED, detail=col("detail"))
    _report_rejections(run, failed)


def write_raw_copy(change: Transaction, zone: zones.Zone, rows: DataFrame) -> RawCopy:
    """Write ``rows`` as new parts of a Parquet zone."""
    rows, observation = _observe_write_metrics(
        rows.withColumn(zones.PART, zones.new_part_id(change.version))
    )
    return RawCopy(zone.read(rows.sparkSession, change.write(zone, rows)), observation)


def write_split(
    run: Run,
    change: Transaction,
    raw: RawCopy,
    rule: Column,
    deliveries: DataFrame | None,
    target_zones: dict[str, zones.Zone],
) -> DataFrame:
    """Split ``raw`` into the valid and invalid target zones, and remove the replaced deliveries from quarantine.

    Returns ``deliveries`` (by default, those that have rows) with the columns from ``compute_delivery_stats``.
    """
    spark = raw.rows.sparkSession
    # Both writes and the counts depend only on the raw copy, so their jobs run concurrently.
    with run.auditing_together(), zones.use_concurrent_writers(spark), side_by_side(
        spark
    ) as submit:
        with run.stage(RAW, deliveries):
            outputs = dict(
                zip(
                    (VALID, INVALID), map(_observe_write_metrics, split(raw.rows, rule))
                )
            )
            write_futures = {
                zone_name: submit(change.write, target_zones[zone_name], rows)
                for zone_name, (rows, _) in outputs.items()
            }
            counts = _compute_expected_counts(raw.rows, rule, deliveries)
            if raw.tally is not None:
                _verify_write(run, RAW, raw.tally.get, counts)
        for zone_name, (_, observation) in outputs.items():
            with run.stage(zone_name, counts.deliveries):
                write_futures[zone_name].result()
                _verify_write(run, zone_name, observation.get, counts)
    if QUARANTINE in target_zones:
        change.write(target_zones[QUARANTINE])
    return counts.deliveries


def publish_files(
    run: Run, change: Transaction, files: DataFrame, lake: Lake, feed: Feed
) -> ScanResult[DataFrame]:
    """Write validated ``files`` in the given transaction. The result holds manifest entries for the readable files.

    A file that cannot be fully read is audited as failed, and none of its rows are written.
    """
    spark = files.sparkSession
    target_zones = lake.zones(feed)
    with use_default_conf(spark, "spark.sql.files.openCostInBytes", _FILE_OPEN_COST):
        with run.stage(RAW, files):
            scan_result = scan_feed_rows(
                files.filter("has_rows"),
                feed,
                lambda rows: write_raw_copy(change, target_zones[RAW], rows),
            )
        if scan_result.n_damaged:
            report_failures(run, RAW, scan_result.damaged)
            files = files.join(scan_result.damaged, _DELIVERY_COLUMNS, "left_anti")
        delivery_stats = write_split(
            run, change, scan_result.result, feed.rule, files, target_zones
        )
    entry_columns = {
        "delivered_at": col("modified_at"),
        **new_entry_columns(feed.required, as_sent=True),
    }
    return scan_result._replace(result=delivery_stats.withColumns(entry_columns))


def publish_rows(
    rows: DataFrame,
    lake: Lake,
    deliveries: DataFrame | None = None,
    feed: Feed = CATALOG_FEED,
) -> None:
    """Publish ``deliveries`` (by default all) from their raw ``rows``, replacing their previous output.

    Use this to republish a corrected delivery, including one from batch ingestion. Its old records are removed from
    every zone, even zones where it has no new records; unlisted deliveries are unaffected. Only the data files that
    contain the listed deliveries are read and rewritten. The change is atomic for readers, so an interrupted call
    needs no repair.
    """
    spark = rows.sparkSession
    with Run(
        f"publishing to {lake.valid} and {lake.invalid}", lake.audit
    ) as run, Scratch(spark):
        manifest, selection = Manifest(spark, lake), None
        if deliveries is not None:
            selection = DeliverySelection(deliveries.select(*DELIVERY_KEY).distinct())
            rows = selection.join(rows, "left_semi")
        elif manifest.version:
            selection = DeliverySelection(rows.select(*DELIVERY_KEY).distinct())
        if selection is None or selection.count:
            publish_selected(
                run, Transaction(manifest, selection), rows, selection, lake, feed
            )


def publish_selected(
    run: Run,
    change: Transaction,
    rows: DataFrame,
    chosen: DeliverySelection | None,
    lake: Lake,
    feed: Feed,
) -> None:
    """Overwrite the ``chosen`` deliveries with ``rows`` and commit. ``chosen`` may be ``None`` for a new lake."""
    if missing_columns := {name.lower() for name in feed.columns} - {
        name.lower() for name in rows.columns
    }:
        raise ValueError(
            f"The rows lack columns of the feed: {sorted(missing_columns)}"
        )
    target_zones = lake.zones(feed)
    delivery_keys = chosen and chosen.table.select(*DELIVERY_KEY)
    with run.stage(RAW, delivery_keys):
        raw = write_raw_copy(change, target_zones[RAW], rows)
    entries = write_split(
        run, change, raw, feed.rule, delivery_keys, target_zones
    ).withColumns(new_entry_columns(feed.required))
    change.commit(
        with_file_metadata(entries, change.manifest.deliveries(chosen and chosen.names))
    )


def with_file_metadata(entries: DataFrame, previous_entries: DataFrame) -> DataFrame:
    """Carry over file metadata from ``previous_entries``, and their ``delivered_at`` where the new value is null."""
    file_metadata = previous_entries.select(
        *DELIVERY_KEY,
        "n_bytes",
        "modified_at",
        "batch",
        col("delivered_at").alias("known_time"),
    )
    return entries.join(file_metadata, _DELIVERY_COLUMNS, "left").withColumn(
        "delivered_at", coalesce("delivered_at", "known_time")
    )


def compute_delivery_stats(
    raw: DataFrame,
    rule: Column,
    count_column_by_zone: dict[str, str] = _COUNT_COLUMN_BY_STAGE,
) -> DataFrame:
    """Aggregate ``raw`` per delivery into its row counts under ``rule``, its ``delivered_at`` and its ``parts``.

    A row has the same part ID in every zone it is written to, so the index is built without reading the CSV files.
    """
    part_stats = raw.groupBy(*DELIVERY_KEY, zones.PART).agg(
        *validity_counts(rule), F.max("delivered_at").alias("time")
    )
    part_refs = (
        when(
            col(count_column) > 0,
            struct(lit(zone).alias("zone"), col(zones.PART).alias("part")),
        )
        for zone, count_column in count_column_by_zone.items()
    )
    return part_stats.groupBy(*DELIVERY_KEY).agg(
        *(F.sum(name).alias(name) for name in _COUNT_COLUMN_BY_STAGE.values()),
        F.max("time").alias("delivered_at"),
        sort_array(concat(*map(collect_list, part_refs))).alias("parts"),
    )


def read_zone(
    spark: SparkSession,
    lake: Lake,
    zone: str,
    feed: Feed = CATALOG_FEED,
    deliveries: DataFrame | None = None,
    *,
    version: int | None = None,
) -> DataFrame:
    """Read ``raw``, ``valid``, ``invalid`` or ``quarantine``. Use ``inputFiles`` to list the files for other tools.

    If ``deliveries`` is given, return only their records and read only the data files that contain them. An earlier
    ``version`` is read completely or not at all; ``lake_versions`` shows which versions are readable.
    """
    manifest = Manifest(spark, lake, version)
    target_zone = lake.zones(feed)[zone]
    if deliveries is None:
        return manifest.read(target_zone).drop(zones.VERSION, zones.PART)
    selection = DeliverySelection(deliveries.select(*DELIVERY_KEY).distinct())
    records = target_zone.read(spark, manifest.copies(target_zone, selection)).drop(
        zones.VERSION, zones.PART
    )
    return selection.join(records, "left_semi").select(*map(column, records.columns))


def read_sides(
    spark: SparkSession,
    lake: Lake,
    feed: Feed = CATALOG_FEED,
    *,
    version: int | None = None,
) -> DataFrame:
    """Read the valid and invalid records at ``version`` (by default the latest), with a ``flag`` naming the zone."""
    manifest = Manifest(spark, lake, version)
    target_zones = lake.zones(feed)
    flagged_df = union_with_flag(
        manifest.read(target_zones[VALID]), manifest.read(target_zones[INVALID])
    )
    return flagged_df.select(*DELIVERY_KEY, *map(column, feed.columns), "flag")


def count_records_by_flag(
    spark: SparkSession, lake: Lake, feed: Feed = CATALOG_FEED
) -> DataFrame:
    """Return ``n_rows`` for each delivery and ``flag`` that has records, counted from the data files."""
    return (
        read_sides(spark, lake, feed)
        .groupBy(*DELIVERY_KEY, "flag")
        .agg(count("*").alias("n_rows"))
    )


def count_records(records: dict[str, DataFrame]) -> DataFrame:
    """Count the records in each named DataFrame as ``n_<name>``, for every delivery that has any."""
    labeled_dfs = (
        rows.select(*DELIVERY_KEY, lit(name).alias("place"))
        for name, rows in records.items()
    )
    counts = (count_if(col("place") == name).alias(f"n_{name}") for name in records)
    return reduce(DataFrame.union, labeled_dfs).groupBy(*DELIVERY_KEY).agg(*counts)


def count_records_by_zone(
    spark: SparkSession,
    lake: Lake,
    feed: Feed = CATALOG_FEED,
    names: tuple[str, ...] = (RAW, VALID, INVALID),
) -> DataFrame:
    """Return ``n_raw``, ``n_valid`` and ``n_invalid`` per delivery that has records, counted from the data files."""
    manifest = Manifest(spark, lake)
    target_zones = lake.zones(feed)
    return count_records({name: manifest.read(target_zones[name]) for name in names})


def _delivery_checksum(copies: Column | None = None) -> Column:
    """Return a checksum that matches for two datasets only if their row counts per delivery match."""
    return checksum(*map(col, DELIVERY_KEY), copies=copies)


def _observe_write_metrics(rows: DataFrame) -> tuple[DataFrame, Observation]:
    """Observe the row count and checksum of ``rows`` during the write, to avoid reading the CSV back."""
    observation = Observation()
    return (
        rows.observe(
            observation,
            count("*").alias("n_rows"),
            _delivery_checksum().alias("checksum"),
        ),
        observation,
    )


def _compute_expected_counts(
    raw: DataFrame, rule: Column, deliveries: DataFrame | None
) -> _ExpectedCounts:
    delivery_stats = compute_delivery_stats(raw, rule)
    if deliveries is not None:
        delivery_stats = deliveries.join(
            delivery_stats, _DELIVERY_COLUMNS, "left"
        ).fillna(0, list(_COUNT_COLUMN_BY_STAGE.values()))
    totals = {}
    for stage, count_column in _COUNT_COLUMN_BY_STAGE.items():
        totals[f"{stage}_rows"] = coalesce(F.sum(count_column), lit(0))
        totals[f"{stage}_checksum"] = _delivery_checksum(col(count_column))
    return _ExpectedCounts(
        *materialize_with_metrics(delivery_stats, "counts", **totals)
    )


def _verify_write(
    run: Run, stage: str, write_metrics: dict, counts: _ExpectedCounts
) -> None:
    """Raise if a write does not match the expected row count of every delivery; otherwise audit those counts.

    The valid and invalid counts sum to the raw count, so passing all three stages proves raw = valid + invalid per file.
    """
    expected = {
        "n_rows": counts.totals[f"{stage}_rows"],
        "checksum": counts.totals[f"{stage}_checksum"],
    }
    if write_metrics != expected:
        raise ReconciliationError(
            f"Stage {stage} wrote {write_metrics}, but the raw rows call for {expected}"
        )
    log_success(stage, write_metrics["n_rows"])
    run.audit(counts.deliveries, stage, n_rows=col(_COUNT_COLUMN_BY_STAGE[stage]))
