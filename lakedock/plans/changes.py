"""Change data feed for consumers that incrementally sync a copy of a lake's records."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, when

from lakedock.catalog import DELIVERY_KEY, INVALID, VALID
from lakedock.functions.text import column
from lakedock.operators.split import union_with_flag
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import (
    Manifest,
    PartEntry,
    DeliverySelection,
    get_part_versions,
)
from lakedock.sources.feeds import CATALOG_FEED, Feed
from lakedock.sources.zones import PART, VERSION, Zone


class ChangeSet:
    """The deliveries that were published, corrected, re-split, held or withdrawn between two versions of a lake.

    Attributes:
        version: the end version of this change set. Pass it to ``changes_since`` to get the next one.
        deliveries: one row per delivery, with the version it last ``changed_in`` and its ``state``: ``published``,
            ``held`` or ``withdrawn``.
    """

    def __init__(self, manifest: Manifest, since: int, zones: dict[str, Zone]) -> None:
        state = (
            when(col("withdrawn").isNotNull(), "withdrawn")
            .when(col("held"), "held")
            .otherwise("published")
        )
        changed_deliveries = manifest.changed_since(since).select(
            *DELIVERY_KEY, "changed_in", state.alias("state")
        )
        self._manifest = manifest
        self._zones = zones
        self._changed = DeliverySelection(changed_deliveries)
        self.version, self.deliveries = manifest.version, self._changed.table

    @cached_property
    def _holders(self) -> list[PartEntry]:
        return self._manifest.parts_of(self._changed)

    def records(self, zone: str) -> DataFrame:
        """Return the changed deliveries' current records in a zone, reading only the data files that contain them."""
        source_zone = self._zones[zone]
        records = source_zone.read(
            self._manifest.spark, get_part_versions(source_zone, self._holders)
        ).drop(VERSION, PART)
        return self._changed.join(records, "left_semi").select(
            *map(column, records.columns)
        )

    def sides(self) -> DataFrame:
        """Return the ``records`` of the valid and invalid zones, with a ``flag`` column identifying the zone."""
        return union_with_flag(self.records(VALID), self.records(INVALID))

    def applied_to(self, snapshot: DataFrame, zone: str) -> DataFrame:
        """Return a zone's ``snapshot`` from the start version, updated to ``version``. This is idempotent."""
        return self.records(zone).unionByName(self._changed.join(snapshot, "left_anti"))


def changes_since(
    spark: SparkSession, lake: Lake, version: int = 0, feed: Feed = CATALOG_FEED
) -> ChangeSet:
    """Return the ``ChangeSet`` after ``version``: 0 for a full load, or the version of the previous change set.

    Each delivery appears once, in its current state, however often it has changed. Deliveries whose records were
    only rewritten to other files, by compaction or because a delivery in the same file was replaced, are excluded.
    Any earlier version can be requested, since superseded files are never read.
    """
    manifest = Manifest(spark, lake)
    if not 0 <= version <= manifest.version:
        raise ValueError(
            f"{lake.manifest} is at version {manifest.version} and has never had version {version}"
        )
    return ChangeSet(manifest, version, lake.zones(feed))
