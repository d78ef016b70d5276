"""Rebuild lost outputs from archived files, which the ingestion guard would otherwise reject as duplicates."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    element_at,
    greatest,
    lit,
    struct,
    when,
)

from lakedock.catalog import DELIVERY_KEY, FAILED, INVALID, RAW, VALID
from lakedock.functions.rules import validity_counts
from lakedock.operators.batches import BatchLimits, iter_batches
from lakedock.plans.deliveries import publish_files, count_records_by_zone
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import (
    Transaction,
    Manifest,
    DeliverySelection,
    build_rule_entry,
)
from lakedock.plans.run import Run, log
from lakedock.session import Scratch, materialize, materialize_with_metrics
from lakedock.sources.feeds import CATALOG_FEED, Feed, scan_feed_rows
from lakedock.sources.files import inspect_files, list_file_names
from lakedock.sources.readers import create_empty_df

_DELIVERY_COLUMNS = list(DELIVERY_KEY)
_STAGES = (RAW, VALID, INVALID)
_EXPECTED_COUNTS_SCHEMA = "source string, file_name string, due_raw bigint, due_valid bigint, due_invalid bigint, failure string"


def replay_archive(
    spark: SparkSession,
    lake: Lake,
    feed: Feed = CATALOG_FEED,
    *,
    limits: BatchLimits = BatchLimits(),
) -> DataFrame:
    """Reconcile every archived file, regardless of name, with the zones, and rebuild outputs with missing records.

    Returns one row per file with its ``action`` (``unusable``, ``rebuilt`` or ``intact``), the number of missing
    records (``n_restored``), and its ``n_raw``, ``n_valid`` and ``n_invalid`` zone counts after the replay. Each
    delivery is checked and rebuilt using its current validation rule. Deliveries that are quarantined or were
    corrected by ``publish_rows`` are expected to differ from their files and count as intact. The archive is never
    modified, each batch of files is rebuilt in a single commit, and an interrupted replay is safe to rerun.
    """
    count_columns = [f"n_{stage}" for stage in _STAGES]
    detail = col("detail")
    is_incomplete = col("n_restored") > 0
    with Run(f"replay of {lake.archive}", lake.audit) as run, Scratch(spark) as scratch:
        files = _inspect_archived_files(
            _drop_missing_parts(Manifest(spark, lake), lake, feed), lake, feed
        )
        comparable_files = files.filter(
            detail.isNull() & col("has_rows") & ~col("known.as_sent").eqNullSafe(False)
        )
        expected_counts = (
            _compute_expected_counts(*batch)
            for batch in _iter_batches_by_rule(comparable_files, feed, limits)
        )
        n_missing = sum(
            greatest(col(f"due_{stage}") - col(f"n_{stage}"), lit(0))
            for stage in _STAGES
        )
        reconciled = (
            files.join(
                reduce(
                    DataFrame.union,
                    expected_counts,
                    create_empty_df(spark, _EXPECTED_COUNTS_SCHEMA),
                ),
                _DELIVERY_COLUMNS,
                "left",
            )
            .join(count_records_by_zone(spark, lake, feed), _DELIVERY_COLUMNS, "left")
            .fillna(0, count_columns)
            .withColumns(
                {"detail": coalesce(detail, "failure"), "n_restored": n_missing}
            )
            .select(*files.columns, "n_restored")
        )
        files, metrics = materialize_with_metrics(
            reconciled,
            "compared",
            unusable=count(detail),
            short=count_if(is_incomplete),
        )
        if metrics["unusable"]:
            log.warning("%d archived files are unusable", metrics["unusable"])
            run.audit(files.filter(detail.isNotNull()), "guard", FAILED, detail=detail)
        for batch, rule_feed in _iter_batches_by_rule(
            files.filter(is_incomplete).drop("detail"), feed, limits
        ):
            _rebuild_deliveries(run, batch, lake, rule_feed)
        log.info("SUCCESS: replay rebuilt %d files", metrics["short"])

        action = (
            when(detail.isNotNull(), "unusable")
            .when(is_incomplete, "rebuilt")
            .otherwise("intact")
        )
        report = files.join(
            count_records_by_zone(spark, lake, feed), _DELIVERY_COLUMNS, "left"
        ).fillna(0, count_columns)
        return scratch.keep(
            report.select(
                *DELIVERY_KEY, action.alias("action"), "n_restored", *count_columns
            ),
            "replay",
        )


def _drop_missing_parts(manifest: Manifest, lake: Lake, feed: Feed) -> Manifest:
    """Tombstone the parts whose files are missing. Until then, readers fail rather than silently skip their rows."""
    stored_parts = {
        name: zone.stored(manifest.spark) for name, zone in lake.zones(feed).items()
    }
    missing_parts = [
        entry._replace(version=None)
        for entry in manifest.parts
        if entry.version
        and entry.zone in stored_parts
        and (entry.part, entry.version) not in stored_parts[entry.zone]
    ]
    if not missing_parts:
        return manifest
    log.warning("%d data files are lost", len(missing_parts))
    return manifest.commit(missing_parts)


def _inspect_archived_files(manifest: Manifest, lake: Lake, feed: Feed) -> DataFrame:
    """Inspect the archived files, adding their manifest metadata (``known``) and their ``required`` columns."""
    manifest_metadata = struct(
        "batch", "modified_at", "delivered_at", "as_sent", "rules"
    ).alias("known")
    required = element_at(coalesce("known.rules", build_rule_entry(feed.required)), -1)[
        "required"
    ]
    files = inspect_files(
        list_file_names(manifest.spark, lake.archive), block_bytes=feed.block_bytes
    )
    files = files.join(
        manifest.deliveries().select(*DELIVERY_KEY, manifest_metadata),
        _DELIVERY_COLUMNS,
        "left",
    )
    return materialize(
        files.withColumns({"detail": feed.refusal(), "required": required}), "archive"
    )


def _iter_batches_by_rule(
    files: DataFrame, feed: Feed, limits: BatchLimits
) -> Iterator[tuple[DataFrame, Feed]]:
    """Yield batches of files that share a validation rule, each with a feed using that rule. A lake has few rules."""
    for required, *totals in (
        files.groupBy("required").agg(count("*"), F.sum("n_bytes")).collect()
    ):
        for batch in iter_batches(
            files.filter(col("required") == lit(required)), *totals, limits
        ):
            yield batch, replace(feed, required=tuple(required))


def _compute_expected_counts(files: DataFrame, feed: Feed) -> DataFrame:
    """Return each file's expected record count per zone, or its ``failure`` if it could not be read."""

    def count_records(rows: DataFrame) -> DataFrame:
        return materialize(
            rows.groupBy(*DELIVERY_KEY).agg(*validity_counts(feed.rule)), "due"
        )

    counts, corrupt_files, _ = scan_feed_rows(files, feed, count_records)
    return counts.unionByName(corrupt_files, allowMissingColumns=True)


def _rebuild_deliveries(run: Run, files: DataFrame, lake: Lake, feed: Feed) -> None:
    with Scratch(files.sparkSession):
        transaction = Transaction(
            Manifest(files.sparkSession, lake),
            DeliverySelection(files.select(*DELIVERY_KEY)),
        )
        entries, _, n_corrupt = publish_files(run, transaction, files, lake, feed)
        if n_corrupt:
            raise OSError(
                f"{n_corrupt} archived files became unreadable during the replay"
            )
        preserved_columns = {
            name: coalesce(f"known.{name}", name)
            for name in ("modified_at", "delivered_at", "rules")
        }
        transaction.commit(
            entries.withColumns({**preserved_columns, "batch": col("known.batch")})
        )
