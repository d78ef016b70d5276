"""Withdraw published deliveries from the lake, for example when the source recalls them."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, struct

from lakedock.catalog import DELIVERY_KEY
from lakedock.plans.deliveries import publish_rows, count_records_by_zone
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import Transaction, Manifest, DeliverySelection
from lakedock.plans.run import Run, log
from lakedock.session import Scratch, resolve_output_folder, side_by_side
from lakedock.sources.feeds import CATALOG_FEED, Feed
from lakedock.sources.tables import read_table, table_query
from lakedock.sources.zones import use_concurrent_writers


def mark_withdrawn(entries: DataFrame, reason: str) -> DataFrame:
    """Mark manifest ``entries`` as withdrawn and reset their parts, row counts and flags."""
    column_updates = {
        "withdrawn": struct(lit(reason).alias("reason"), "n_rows"),
        "parts": F.slice("parts", 1, 0),
        **dict.fromkeys(["n_rows", "n_valid", "n_invalid"], lit(0)),
        **dict.fromkeys(["as_sent", "held"], lit(False)),
    }
    return entries.withColumns(column_updates)


def withdraw(
    deliveries: DataFrame, lake: Lake, reason: str, feed: Feed = CATALOG_FEED
) -> int:
    """Delete the records of ``deliveries`` from every zone in one commit and return the number of deliveries withdrawn.

    Only the affected data files are rewritten, and an interrupted withdrawal is safe to retry. Unknown or already
    withdrawn deliveries are skipped. The manifest records the ``reason``, and ``replay_archive`` does not rebuild
    withdrawn deliveries; only republishing restores them. Their records are physically deleted by the next
    ``clean_lake`` with a later cutoff, and their source files remain in the archive.
    """
    spark = deliveries.sparkSession
    with Run(f"withdrawal: {reason}"), Scratch(spark):
        manifest = Manifest(spark, lake)
        requested = DeliverySelection(deliveries.select(*DELIVERY_KEY).distinct())
        to_withdraw = DeliverySelection(
            requested.join(manifest.deliveries(requested.names), "left_semi").filter(
                col("withdrawn").isNull()
            )
        )
        if to_withdraw.count:
            transaction = Transaction(manifest, to_withdraw)
            with use_concurrent_writers(spark), side_by_side(spark) as submit:
                for zone in lake.zones(feed).values():
                    submit(transaction.write, zone)
            transaction.commit(mark_withdrawn(to_withdraw.table, reason))
        log.info("SUCCESS: withdrew %d deliveries", to_withdraw.count)
    return to_withdraw.count


def withdrawals(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return the currently withdrawn deliveries, each with its ``reason`` and its ``n_rows`` before withdrawal."""
    return (
        Manifest(spark, lake)
        .deliveries()
        .filter(col("withdrawn").isNotNull())
        .select(*DELIVERY_KEY, "withdrawn.*")
    )


@table_query
def delivery_withdrawal(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the raw rows to a lake, then withdraw the deliveries whose files were never archived.

    Returns the withdrawn row count and the remaining record count in each zone, per delivery.
    """
    lake = replace(
        Lake.under(resolve_output_folder(spark, tables, output, "lake")), audit=None
    )
    publish_rows(read_table(spark, tables, "catalog_rows"), lake)
    archived = read_table(spark, tables, "archived_files")
    withdraw(
        Manifest(spark, lake)
        .deliveries()
        .join(archived, list(DELIVERY_KEY), "left_anti"),
        lake,
        "not archived",
    )
    withdrawn_counts = withdrawals(spark, lake).select(
        *DELIVERY_KEY, col("n_rows").alias("n_withdrawn")
    )
    return withdrawn_counts.join(
        count_records_by_zone(spark, lake), list(DELIVERY_KEY), "full"
    ).fillna(0)
