"""Quarantine deliveries with too many rejects, and release them once their source's limit allows it."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lakedock.catalog import DELIVERY_KEY, INVALID, QUARANTINE, VALID
from lakedock.plans.deliveries import (
    compute_delivery_stats,
    publish_selected,
    publish_rows,
    with_file_metadata,
    write_raw_copy,
    count_records_by_zone,
)
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import (
    Transaction,
    Manifest,
    DeliverySelection,
    new_entry_columns,
)
from lakedock.plans.run import Run, log
from lakedock.plans.validation import HELD, PASSED, evaluate_deliveries
from lakedock.session import Scratch, resolve_output_folder
from lakedock.sources import storage
from lakedock.sources.feeds import CATALOG_FEED
from lakedock.sources.readers import read_parquet
from lakedock.sources.sinks import write_parquet
from lakedock.sources.tables import read_table, table_query
from lakedock.sources.zones import Zone


def _zones(lake: Lake) -> dict[str, Zone]:
    if lake.quarantine is None:
        raise ValueError("This needs a lake with a quarantine")
    return lake.zones(CATALOG_FEED)


def publish_or_quarantine(rows: DataFrame, verdicts: DataFrame, lake: Lake) -> None:
    """Publish the deliveries that passed and quarantine the rest, given stored ``evaluate_deliveries`` results.

    A delivery is either fully published or fully quarantined: its earlier records are removed from every zone.
    """
    spark, zones = rows.sparkSession, _zones(lake)
    publish_rows(rows, lake, verdicts.filter(col("verdict") == PASSED))
    with Scratch(spark):
        quarantined = DeliverySelection(
            verdicts.filter(col("verdict") == HELD).select(*DELIVERY_KEY)
        )
        if not quarantined.count:
            return
        transaction = Transaction(Manifest(spark, lake), quarantined)
        raw_copy = write_raw_copy(
            transaction, zones.pop(QUARANTINE), quarantined.join(rows, "left_semi")
        )
        for zone in zones.values():
            transaction.write(zone)
        delivery_stats = compute_delivery_stats(
            raw_copy.rows, CATALOG_FEED.rule, {QUARANTINE: "n_rows"}
        )
        entries = delivery_stats.withColumns(
            new_entry_columns(CATALOG_FEED.required, held=True)
        )
        transaction.commit(
            with_file_metadata(
                entries, transaction.manifest.deliveries(quarantined.names)
            )
        )


def release(limits: DataFrame, lake: Lake) -> int:
    """Publish quarantined deliveries that don't exceed their source's ``max_invalid_share``, and return the count.

    After the valid and invalid zones are written, a single commit publishes the deliveries and removes them from
    quarantine, so an interrupted release is safe to rerun. A source without a limit has all its deliveries released.
    """
    spark = limits.sparkSession
    quarantine_zone = _zones(lake)[QUARANTINE]
    with Run(f"release from {lake.quarantine}", lake.audit) as run, Scratch(spark):
        manifest = Manifest(spark, lake)
        verdicts = evaluate_deliveries(manifest.read(quarantine_zone), limits)
        released = DeliverySelection(
            verdicts.filter(col("verdict") == PASSED).select(*DELIVERY_KEY)
        )
        if released.count:
            transaction = Transaction(manifest, released)
            rows = released.join(transaction.holding(quarantine_zone), "left_semi")
            publish_selected(run, transaction, rows, released, lake, CATALOG_FEED)
        log.info("SUCCESS: released %d deliveries", released.count)
    return released.count


def get_effective_limits(feed_rules: DataFrame, revised_limits: DataFrame) -> DataFrame:
    """Return each source's limit. A revised limit overrides the original, even if it is null."""
    columns = ("source", "max_invalid_share")
    unrevised_rules = feed_rules.join(revised_limits, "source", "left_anti")
    return unrevised_rules.select(*columns).unionByName(revised_limits.select(*columns))


@table_query
def quarantine_release(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate all deliveries against their agreed limits, then release those that the revised limits allow.

    Writes ``verdicts``, the lake's zones and its ``manifest``, and returns each delivery's ``status`` with
    its record counts per zone.
    """
    output = resolve_output_folder(spark, tables, output, "release")
    lake = replace(Lake.under(output), audit=None)
    verdicts_folder = storage.join(output, "verdicts")
    rows = read_table(spark, tables, "catalog_rows")
    feed_rules = read_table(spark, tables, "feed_rules")
    write_parquet(evaluate_deliveries(rows, feed_rules), verdicts_folder)
    verdicts = read_parquet(spark, verdicts_folder)
    publish_or_quarantine(rows, verdicts, lake)
    release(
        get_effective_limits(feed_rules, read_table(spark, tables, "revised_limits")),
        lake,
    )

    zone_counts = count_records_by_zone(spark, lake, names=(VALID, INVALID, QUARANTINE))
    status = (
        when(col("verdict") == PASSED, PASSED)
        .when(col("n_quarantine") > 0, HELD)
        .otherwise("released")
    )
    return zone_counts.join(
        verdicts.select(*DELIVERY_KEY, "verdict"), list(DELIVERY_KEY)
    ).select(
        *DELIVERY_KEY,
        status.alias("status"),
        "n_valid",
        "n_invalid",
        col("n_quarantine").alias("n_quarantined"),
    )
