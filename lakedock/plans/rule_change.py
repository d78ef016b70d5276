"""Revalidate published deliveries under a new rule, and roll back such rule changes.

The manifest stores each delivery's rule history; the last entry is the active rule. A change appends its rule to
the history of every delivery in a time range, and a rollback removes it. Both then re-split those deliveries from
their raw copies and swap in all their valid and invalid outputs in a single commit.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from dataclasses import replace
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, concat, element_at, lit, size

from lakedock.catalog import DELIVERY_KEY, RAW
from lakedock.functions.text import column
from lakedock.operators.reconcile import ReconciliationError
from lakedock.plans.deliveries import RawCopy, write_split
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import (
    Transaction,
    Manifest,
    DeliverySelection,
    build_rule_entry,
)
from lakedock.plans.run import Run, log
from lakedock.session import Scratch
from lakedock.sources.feeds import CATALOG_FEED, Feed
from lakedock.sources.zones import PART, derived_part_id

_REQUIRED_COLUMN = "_required"


def change_rule(
    spark: SparkSession,
    lake: Lake,
    change_name: str,
    required: Sequence[str],
    since: str | None = None,
    until: str | None = None,
    feed: Feed = CATALOG_FEED,
) -> int:
    """Revalidate the deliveries in ``[since, until)`` against the ``required`` columns and return their count.

    ``change_name`` identifies the change for ``roll_back``. The change is atomic across the valid and invalid
    outputs of all affected deliveries, and only the data files containing them are rewritten. A rerun selects the
    deliveries in the range that don't use the rule yet, so it completes an interrupted change. Held and withdrawn
    deliveries, and those published later, are not affected: pass their jobs a feed with the new rule.
    """
    rule = build_rule_entry(
        replace(feed, required=tuple(required)).required, change_name
    )
    delivered_at = col("delivered_at")
    predicate = _is_published() & (F.slice("rules", -1, 1) != rule)
    if since is not None:
        predicate &= delivered_at >= lit(since).cast("timestamp_ntz")
    if until is not None:
        predicate &= delivered_at < lit(until).cast("timestamp_ntz")
    return _revalidate_deliveries(
        spark,
        f"rule change {change_name}",
        lake,
        feed,
        predicate,
        concat(_rules_without(change_name), rule),
    )


def roll_back(
    spark: SparkSession, lake: Lake, change_name: str, feed: Feed = CATALOG_FEED
) -> int:
    """Revert the rule change ``change_name``, revalidate the affected deliveries and return their count.

    Data published or corrected since then is preserved, as are later rule changes. The rollback is atomic.
    """
    remaining_rules = _rules_without(change_name)
    return _revalidate_deliveries(
        spark,
        f"rollback of {change_name}",
        lake,
        feed,
        size(remaining_rules) < size("rules"),
        remaining_rules,
    )


def rules_in_force(spark: SparkSession, lake: Lake) -> DataFrame:
    """Return each published delivery's ``required`` columns and the ``change`` that set them, if any."""
    published = Manifest(spark, lake).deliveries().filter(_is_published())
    return published.withColumn("rule", element_at("rules", -1)).select(
        *DELIVERY_KEY, "delivered_at", "rule.*"
    )


def _is_published() -> Column:
    return ~col("held") & col("withdrawn").isNull()


def _rules_without(change_name: str) -> Column:
    return F.filter("rules", lambda rule: ~rule.change.eqNullSafe(change_name))


def _revalidate_deliveries(
    spark: SparkSession,
    subject: str,
    lake: Lake,
    feed: Feed,
    predicate: Column,
    new_rules: Column,
) -> int:
    zones = lake.zones(feed)
    with Run(subject) as run, Scratch(spark):
        manifest = Manifest(spark, lake)
        selection = DeliverySelection(
            manifest.deliveries()
            .filter(predicate)
            .withColumn("rules", new_rules)
            .drop("n_valid", "n_invalid")
        )
        if selection.count:
            transaction = Transaction(manifest, selection)
            required_columns = element_at("rules", -1)["required"].alias(
                _REQUIRED_COLUMN
            )
            raw_df = selection.join(
                transaction.holding(zones[RAW]), "inner", required_columns
            )
            raw_copy = RawCopy(
                raw_df.withColumn(PART, derived_part_id(transaction.version))
            )
            checks = (
                column(name).isNotNull()
                | ~array_contains(_REQUIRED_COLUMN, name.lower())
                for name in feed.columns
            )
            split_stats = write_split(
                run, transaction, raw_copy, reduce(operator.and_, checks), None, zones
            )
            with run.stage(RAW):
                transaction.commit(_with_split_stats(selection.table, split_stats))
        log.info("SUCCESS: split %d deliveries anew", selection.count)
    return selection.count


def _with_split_stats(entries: DataFrame, split_stats: DataFrame) -> DataFrame:
    """Update ``entries`` with the row counts and parts in ``split_stats``; raise if the counts don't reconcile."""
    split_parts = F.filter("parts", lambda part: part.zone != RAW).alias("side_parts")
    entries = entries.join(
        split_stats.select(*DELIVERY_KEY, "n_valid", "n_invalid", split_parts),
        list(DELIVERY_KEY),
        "left",
    )
    entries = entries.fillna(0, ["n_valid", "n_invalid"])
    if mismatch := entries.filter(
        col("n_valid") + col("n_invalid") != col("n_rows")
    ).first():
        raise ReconciliationError(
            f"The raw copy of {mismatch.source}/{mismatch.file_name} is incomplete"
        )
    return entries.withColumn(
        "parts", concat(F.filter("parts", lambda part: part.zone == RAW), "side_parts")
    )
