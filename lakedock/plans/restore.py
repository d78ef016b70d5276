"""Roll a lake back to an earlier version, e.g. after a faulty load.

Committed data files are immutable, so a rollback is a single commit that references them again. The manifest retains
the entries of its latest version and the 16 before it, and their data files remain until ``clean_lake`` runs.
"""

from __future__ import annotations

from datetime import datetime
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_if, lit, struct, when

from lakedock.catalog import DELIVERY_KEY
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import Manifest, PartEntry, DeliverySelection
from lakedock.plans.run import Run, log
from lakedock.plans.withdrawal import mark_withdrawn
from lakedock.session import Scratch, materialize_with_metrics
from lakedock.sources.feeds import CATALOG_FEED


class LakeVersion(NamedTuple):
    """A lake version: when its data files last changed (UTC), how many it has, and whether all of them still exist."""

    version: int
    changed_at: datetime | None
    n_files: int
    is_whole: bool


def lake_versions(spark: SparkSession, lake: Lake) -> list[LakeVersion]:
    """List the manifest's retained versions, oldest first. Those with ``is_whole`` set can be read and restored."""
    stored_files = {
        (name, *part_version)
        for name, zone in lake.zones(CATALOG_FEED).items()
        for part_version in zone.stored(spark)
    }

    def describe_version(version: int) -> LakeVersion:
        parts = _get_visible_parts(Manifest(spark, lake, version)).values()
        files = {
            (entry.zone, entry.part, entry.version) for entry in parts if entry.version
        }
        return LakeVersion(
            version,
            max((entry.since for entry in parts), default=None),
            len(files),
            files <= stored_files,
        )

    return [
        describe_version(version)
        for version in Manifest(spark, lake).kept_versions()
        if version
    ]


def restore_lake(spark: SparkSession, lake: Lake, version: int) -> int:
    """Restore every zone to its state at ``version``, and return the number of deliveries whose records changed.

    This is a metadata-only operation, so it works for any feed, and an interrupted restore is safe to rerun. It raises
    if a cleanup has deleted a file of that version. Deliveries withdrawn since then are reinstated, and those added
    since then are marked as withdrawn; their files stay in the archive. The restore commits a new version, so
    ``changes_since`` reports it, and it can be undone by restoring the preceding version.
    """
    with Run(f"restore of version {version}"), Scratch(spark):
        current = Manifest(spark, lake)
        target = Manifest(spark, lake, version)
        n_files = sum(
            len(target.copies(zone)) for zone in lake.zones(CATALOG_FEED).values()
        )
        entries, metrics = materialize_with_metrics(
            _get_entries_to_restore(current, target),
            "entries",
            n=count("*"),
            n_changed=count_if(_changed_after(current.version)),
        )
        if (parts := _get_parts_to_restore(current, target)) or metrics["n"]:
            current.commit(parts, entries, same_records=True)
        log.info(
            "SUCCESS: restored %d deliveries; the lake has %d data files",
            metrics["n_changed"],
            n_files,
        )
    return metrics["n_changed"]


def _changed_after(version: int) -> Column:
    return col("changed_in") > version


def _get_visible_parts(manifest: Manifest) -> dict[tuple[str, int], PartEntry]:
    return {
        (entry.zone, entry.part): entry for entry in manifest.parts if entry.visible
    }


def _get_parts_to_restore(current: Manifest, target: Manifest) -> list[PartEntry]:
    """Return entries for the parts that have a different version in ``target``, or are absent from it."""
    current_parts = _get_visible_parts(current)
    target_parts = {
        key: entry._replace(version=None) for key, entry in current_parts.items()
    } | _get_visible_parts(target)
    current_versions = {key: entry.version for key, entry in current_parts.items()}
    return [
        entry
        for key, entry in target_parts.items()
        if entry.version != current_versions.get(key)
    ]


def _get_entries_to_restore(current: Manifest, target: Manifest) -> DataFrame:
    """Return entries for the deliveries that differ from ``target``. Those that only moved keep their ``changed_in``."""
    newer_entries = DeliverySelection(current.entered_since(target.version))
    next_version = lit(current.version + 1)
    target_entries = newer_entries.join(
        target.deliveries(newer_entries.names),
        "inner",
        _changed_after(target.version).alias("has_changed"),
    )
    target_entries = target_entries.withColumn(
        "changed_in",
        when(col("has_changed"), next_version).otherwise(col("changed_in")),
    )
    added_entries = newer_entries.table.join(
        target_entries, list(DELIVERY_KEY), "left_anti"
    ).filter(col("withdrawn").isNull())
    withdrawn_entries = mark_withdrawn(
        added_entries, f"not in the restored version {target.version}"
    )

    content = struct(
        *(name for name in newer_entries.table.columns if name != "changed_in")
    ).alias("content")
    differing_entries = target_entries.select("*", content).join(
        newer_entries.table.select(content), "content", "left_anti"
    )
    return differing_entries.drop("content", "has_changed").unionByName(
        withdrawn_entries.withColumn("changed_in", next_version)
    )
