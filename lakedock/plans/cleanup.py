"""Vacuum a lake: remove the uncommitted output of interrupted runs and superseded part versions."""

from __future__ import annotations

from datetime import datetime
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    regexp_extract,
    substr,
    when,
)

from lakedock.catalog import DELIVERY_KEY, INVALID, RAW, VALID
from lakedock.functions.times import to_utc
from lakedock.plans.deliveries import count_records
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import (
    Transaction,
    Manifest,
    PartEntry,
    DeliverySelection,
    get_part_versions,
)
from lakedock.plans.run import Run, log
from lakedock.session import (
    Scratch,
    materialize,
    materialize_with_metrics,
    shared_folder,
    side_by_side,
)
from lakedock.sources import storage
from lakedock.sources.feeds import CATALOG_FEED, Feed
from lakedock.sources.files import list_files_recursive, with_archived_flag
from lakedock.sources.readers import create_empty_df
from lakedock.sources.zones import PART, Zone, use_concurrent_writers

INTERMEDIATE = "intermediate"

_DELIVERY_COLUMNS = list(DELIVERY_KEY)
_REPORTED_ZONES = (RAW, VALID, INVALID, INTERMEDIATE)


def intermediate_zone(path: str, feed: Feed = CATALOG_FEED) -> Zone:
    """Return a zone outside the lake in which runs have staged raw rows."""
    return Zone(INTERMEDIATE, path, feed.raw_schema)


def clean_lake(
    spark: SparkSession,
    lake: Lake,
    cutoff: str,
    intermediate: str | None = None,
    feed: Feed = CATALOG_FEED,
) -> DataFrame:
    """Delete uncommitted output older than ``cutoff`` (in UTC), and part versions superseded before it.

    A delivery is ``complete`` if it is in the archive or the manifest. Otherwise it is ``recent`` if its latest
    delivery time (falling back to write time) is at or after the cutoff, and ``removed`` if before. Uncommitted output
    for a delivery that is in the manifest is also deleted. ``intermediate`` is the path of an ``intermediate_zone``.
    Returns each delivery's ``state``, its record count per zone (excluding superseded versions) and ``n_removed``.

    Files in use by readers are never written or deleted, so an interruption cannot lose published records. Ingress,
    the archive and the audit table are untouched. An interrupted cleanup is safe to retry. Choose a cutoff earlier
    than the start of the oldest reader that may still be running.
    """
    zones = lake.zones(feed) | (
        {INTERMEDIATE: intermediate_zone(intermediate, feed)} if intermediate else {}
    )
    cutoff_time = datetime.fromisoformat(cutoff)
    with Run(f"cleanup before {cutoff}"), Scratch(spark) as scratch:
        manifest = _register_uncommitted_parts(Manifest(spark, lake), zones)
        part_stats = materialize(
            _summarize_uncommitted_parts(manifest, zones), "holdings"
        )
        delivery_states, removal_metrics = materialize_with_metrics(
            _classify_deliveries(part_stats, manifest, lake, cutoff),
            "states",
            n=count_if(col("n_removed") > 0),
        )
        if removal_metrics["n"]:
            manifest = _without(
                DeliverySelection(delivery_states.filter(col("n_removed") > 0)),
                part_stats,
                manifest,
                zones,
            )
        _vacuum_unused_versions(manifest, zones, cutoff_time)

        records = {
            name: zone.read(spark, get_part_versions(zone, manifest.parts))
            for name, zone in zones.items()
        }
        remaining_counts = count_records(
            {
                name: records.get(name, create_empty_df(spark, feed.raw_schema))
                for name in _REPORTED_ZONES
            }
        )
        report = (
            remaining_counts.join(delivery_states, _DELIVERY_COLUMNS, "full")
            .fillna(0)
            .fillna("complete", ["state"])
        )
        return scratch.keep(
            report.select(
                *DELIVERY_KEY, "state", *remaining_counts.columns[2:], "n_removed"
            ),
            "cleanup",
        )


def stale_work_folders(spark: SparkSession, cutoff: str) -> DataFrame:
    """List the intermediate table folders under the shared folder that have not been modified since ``cutoff``.

    They are left by killed runs and by queries that return such a table. Other applications share the folder and may
    still be using a result, so nothing is deleted. Returns each ``folder`` with its ``n_bytes`` and ``modified_at``.
    """
    root = storage.join(storage.qualify_path(spark, shared_folder(spark)), "")
    folder_name = regexp_extract(
        substr("path", lit(len(root) + 1)), r"^([^/]+-[0-9a-f]{32})/", 1
    )
    files = list_files_recursive(spark, root).filter(folder_name != "")
    files_by_folder = files.groupBy(concat(lit(root), folder_name).alias("folder"))
    folder_stats = files_by_folder.agg(
        F.sum("n_bytes").alias("n_bytes"), F.max("modified_at").alias("modified_at")
    )
    return folder_stats.filter(col("modified_at") < lit(cutoff).cast("timestamp_ntz"))


def _register_uncommitted_parts(manifest: Manifest, zones: dict[str, Zone]) -> Manifest:
    """Register new parts from interrupted jobs, hidden from readers, so that they can be rewritten like any other."""
    manifest.claim_zones()
    registered_keys = {entry[:2] for entry in manifest.parts}
    uncommitted_parts = [
        PartEntry(name, *part_version, visible=False)
        for name, zone in zones.items()
        for part_version in zone.stored(manifest.spark)
        if part_version.is_first and (name, part_version.part) not in registered_keys
    ]
    if inconsistent_zones := [
        entry.zone
        for entry in uncommitted_parts
        if entry.version > manifest.version + 1
    ]:
        raise ValueError(
            f"{zones[inconsistent_zones[0]].path} has later versions than the manifest can explain"
        )
    return manifest.commit(uncommitted_parts) if uncommitted_parts else manifest


def _summarize_uncommitted_parts(
    manifest: Manifest, zones: dict[str, Zone]
) -> DataFrame:
    """Return ``n_records`` and the latest delivery and write times for each hidden part and delivery."""
    hidden_parts = [entry for entry in manifest.parts if not entry.visible]

    def read_hidden_records(zone: Zone) -> DataFrame:
        part_versions = get_part_versions(zone, hidden_parts)
        null_timestamp = lit(None).cast("timestamp_ntz")
        return zone.read(manifest.spark, part_versions).select(
            lit(zone.name).alias("zone"),
            PART,
            *DELIVERY_KEY,
            (null_timestamp if zone.dialect else col("delivered_at")).alias(
                "delivered_at"
            ),
            (
                to_utc(col("_metadata.file_modification_time"))
                if part_versions
                else null_timestamp
            ).alias("written_at"),
        )

    max_timestamps = (
        F.max(name).alias(name) for name in ("delivered_at", "written_at")
    )
    records = reduce(DataFrame.union, map(read_hidden_records, zones.values()))
    return records.groupBy("zone", PART, *DELIVERY_KEY).agg(
        count("*").alias("n_records"), *max_timestamps
    )


def _classify_deliveries(
    part_stats: DataFrame, manifest: Manifest, lake: Lake, cutoff: str
) -> DataFrame:
    """Return the ``state`` of each delivery that has hidden records, and the number of records to remove."""
    latest_time = coalesce(F.max("delivered_at"), F.max("written_at"))
    deliveries = part_stats.groupBy(*DELIVERY_KEY).agg(
        latest_time.alias("time"), F.sum("n_records").alias("n_records")
    )
    in_manifest = col("held").isNotNull()
    is_expired = col("time") < lit(cutoff).cast("timestamp_ntz")
    state = (
        when(col("archived") | in_manifest, "complete")
        .when(is_expired, "removed")
        .otherwise("recent")
    )
    n_removed = when(in_manifest | (state == "removed"), col("n_records")).otherwise(0)
    return (
        with_archived_flag(deliveries, lake.archive)
        .join(
            manifest.deliveries().select(*DELIVERY_KEY, "held"),
            _DELIVERY_COLUMNS,
            "left",
        )
        .select(*DELIVERY_KEY, state.alias("state"), n_removed.alias("n_removed"))
    )


def _without(
    to_remove: DeliverySelection,
    part_stats: DataFrame,
    manifest: Manifest,
    zones: dict[str, Zone],
) -> Manifest:
    affected_parts = set(
        map(
            tuple,
            to_remove.join(part_stats, "left_semi")
            .select("zone", PART)
            .distinct()
            .collect(),
        )
    )
    transaction = Transaction(
        manifest,
        to_remove,
        [entry for entry in manifest.parts if entry[:2] in affected_parts],
    )
    with use_concurrent_writers(manifest.spark), side_by_side(manifest.spark) as submit:
        for zone in zones.values():
            submit(transaction.write, zone)
    return transaction.commit()


def _vacuum_unused_versions(
    manifest: Manifest, zones: dict[str, Zone], cutoff_time: datetime
) -> None:
    """Clear unreferenced part versions, except those that may have been visible to readers since ``cutoff_time``."""
    entries = {entry[:2]: entry for entry in manifest.parts}

    def is_used(zone: str, part: int, version: int) -> bool:
        entry = entries.get((zone, part))
        return entry is not None and (
            entry.version == version or (entry.visible and entry.since >= cutoff_time)
        )

    with use_concurrent_writers(manifest.spark), side_by_side(manifest.spark) as submit:
        for zone in zones.values():
            stored_parts = zone.stored(manifest.spark)
            unused_parts = {
                part_version
                for part_version in stored_parts
                if not is_used(zone.name, *part_version)
            }
            live_versions = {
                part_version.version for part_version in stored_parts - unused_parts
            }
            for folder in {
                (
                    part_version.version,
                    (
                        part_version.part
                        if part_version.version in live_versions
                        else None
                    ),
                )
                for part_version in unused_parts
            }:
                submit(zone.vacate, manifest.spark, *folder)
            log.info("%s: %d parts are no longer needed", zone.name, len(unused_parts))
