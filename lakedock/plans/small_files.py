"""Compact the small data files left by frequent batch runs or stream triggers, transparently to readers.

A zone's small parts are bin-packed, oldest first, into groups of roughly the target size, and one task writes each
group as a new version of its oldest part. A single manifest commit then switches to those versions, retires the
other parts and remaps their deliveries to the compacted ones. Parts that are already large enough are not read.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator, Sequence
from typing import NamedTuple, TypeVar

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import (
    bool_or,
    broadcast,
    coalesce,
    col,
    collect_set,
    count,
    inline,
    sort_array,
    struct,
)

from lakedock.catalog import DELIVERY_KEY
from lakedock.functions.hashes import checksum
from lakedock.functions.text import column
from lakedock.operators.batches import BatchLimits
from lakedock.operators.reconcile import ReconciliationError
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import (
    Manifest,
    PartEntry,
    get_part_versions,
    require_matching_layout,
)
from lakedock.plans.run import Run, log
from lakedock.session import side_by_side
from lakedock.sources.feeds import CATALOG_FEED, Feed
from lakedock.sources.readers import create_small_df
from lakedock.sources.zones import PART, PartVersion, Zone, use_concurrent_writers

TARGET_BYTES = 128 * 2**20

Item = TypeVar("Item")


class CompactionResult(NamedTuple):
    """The number of small files merged and of compacted files written."""

    n_merged: int
    n_written: int


class _CompactionGroup(NamedTuple):
    """Parts of one zone to merge into the first part in the group."""

    zone: Zone
    copies: list[PartVersion]


def compact_lake(
    spark: SparkSession,
    lake: Lake,
    feed: Feed = CATALOG_FEED,
    *,
    target_bytes: int = TARGET_BYTES,
    files_per_commit: int = BatchLimits.n_files,
) -> CompactionResult:
    """Compact each zone's data files of at most half ``target_bytes`` into files of up to about ``target_bytes``.

    The target also bounds how much data is rewritten when a delivery is later replaced. Files are merged in batches
    of at most ``files_per_commit``. Each batch is read back and verified before it is committed, so an interrupted
    compaction keeps its committed batches and is safe to retry. The small files remain available to active readers
    until ``clean_lake`` runs; the next compaction then prunes their entries, so the manifest doesn't grow with
    every file ever written. ``changes_since`` does not report compacted deliveries as changed.
    """
    if files_per_commit < 2:
        raise ValueError(f"A step merges at least 2 files, not {files_per_commit}")
    with Run(f"compaction under {lake.manifest}"):
        manifest = _prune_retired_entries(Manifest(spark, lake), lake.zones(feed))
        groups = [
            _CompactionGroup(zone, part_versions)
            for zone in lake.zones(feed).values()
            for part_versions in _bin_pack(
                _find_small_parts(manifest, zone, target_bytes // 2),
                target_bytes,
                files_per_commit,
            )
            if len(part_versions) > 1
        ]
        for batch in _bin_pack(
            ((group, len(group.copies)) for group in groups),
            files_per_commit,
            files_per_commit,
        ):
            manifest = _compact_groups(manifest, batch)
        result = CompactionResult(
            sum(len(group.copies) for group in groups), len(groups)
        )
        log.info("SUCCESS: merged %d data files into %d", *result)
    return result


def _prune_retired_entries(manifest: Manifest, zones: dict[str, Zone]) -> Manifest:
    """Remove the manifest entries of retired parts that have no version left in storage."""
    retired_entries = [
        entry
        for entry in manifest.parts
        if entry.version is None and entry.zone in zones
    ]
    zone_names = {entry.zone for entry in retired_entries}
    stored_parts = {
        (name, part_version.part)
        for name in zone_names
        for part_version in zones[name].stored(manifest.spark)
    }
    stale_entries = [
        entry for entry in retired_entries if entry[:2] not in stored_parts
    ]
    return manifest.forget(stale_entries) if stale_entries else manifest


def _find_small_parts(
    manifest: Manifest, zone: Zone, max_bytes: int
) -> list[tuple[PartVersion, int]]:
    """Return the visible parts of at most ``max_bytes`` with their sizes, oldest first."""
    require_matching_layout(zone, (entry for entry in manifest.parts if entry.version))
    sizes = zone.sizes(
        manifest.spark,
        get_part_versions(zone, (entry for entry in manifest.parts if entry.visible)),
    )
    return sorted(
        (part_version, n_bytes)
        for part_version, n_bytes in sizes.items()
        if n_bytes <= max_bytes
    )


def _bin_pack(
    weighted_items: Iterable[tuple[Item, int]], capacity: int, max_items: int
) -> Iterator[list[Item]]:
    """Greedily pack consecutive items into bins, starting a new one when ``capacity`` or ``max_items`` is reached."""
    current_bin, total_weight = [], 0
    for item, weight in weighted_items:
        if current_bin and (
            total_weight + weight > capacity or len(current_bin) == max_items
        ):
            yield current_bin
            current_bin, total_weight = [], 0
        current_bin.append(item)
        total_weight += weight
    if current_bin:
        yield current_bin


def _compact_groups(manifest: Manifest, groups: Sequence[_CompactionGroup]) -> Manifest:
    manifest.claim_zones()
    layouts = {zone: zone.layout for zone in {group.zone for group in groups}}
    with use_concurrent_writers(manifest.spark), side_by_side(manifest.spark) as submit:
        for zone in layouts:
            submit(
                _write_compacted,
                manifest,
                zone,
                [group for group in groups if group.zone == zone],
            )
    part_entries = [
        PartEntry(
            zone.name,
            part_version.part,
            manifest.version + 1 if part_version == part_versions[0] else None,
            layout=layouts[zone],
        )
        for zone, part_versions in groups
        for part_version in part_versions
    ]
    return manifest.commit(
        part_entries,
        _remap_entries(
            manifest.deliveries(), _build_part_mapping(manifest.spark, groups)
        ),
        same_records=True,
    )


def _build_part_mapping(
    spark: SparkSession, groups: Sequence[_CompactionGroup]
) -> DataFrame:
    """Build a broadcast lookup table mapping each part in a batch to its group index and target part."""
    mapping_rows = [
        (
            zone.name,
            part_version.part,
            {"group": group_index, "into": part_versions[0].part},
        )
        for group_index, (zone, part_versions) in enumerate(groups)
        for part_version in part_versions
    ]
    return broadcast(
        create_small_df(
            spark,
            mapping_rows,
            "zone string, part bigint, _move struct<`group`:int,`into`:bigint>",
        )
    )


def _count_and_checksum(df: DataFrame) -> list[Column]:
    return [
        count("*").alias("n_records"),
        checksum(*map(column, df.columns)).alias("checksum"),
    ]


def _write_compacted(
    manifest: Manifest, zone: Zone, groups: Sequence[_CompactionGroup]
) -> None:
    spark, observation = manifest.spark, Observation()
    part_mapping = _build_part_mapping(spark, groups).select(
        col("part").alias(PART), "_move"
    )
    input_df = zone.read(
        spark, [part_version for group in groups for part_version in group.copies]
    ).join(part_mapping, PART)
    repartitioned_df = input_df.repartitionById(
        len(groups), col("_move.group")
    ).withColumn(PART, col("_move.into"))
    # Cluster records by delivery so that lookups can use Parquet statistics to skip the rest of the file.
    compacted_df = zone.fitted(
        repartitioned_df.sortWithinPartitions(PART, *DELIVERY_KEY)
    )
    manifest.require_current()
    written_parts = zone.write(
        compacted_df.observe(observation, *_count_and_checksum(compacted_df)),
        manifest.version + 1,
    )
    written_metrics = (
        zone.read(spark, written_parts)
        .agg(*_count_and_checksum(compacted_df))
        .first()
        .asDict()
    )
    if written_metrics != observation.get:
        raise ReconciliationError(
            f"The merged files of {zone.name} hold {written_metrics}, but the small ones {observation.get}"
        )


def _remap_entries(entries: DataFrame, part_mapping: DataFrame) -> DataFrame:
    """Return the delivery ``entries`` that reference a retired part, remapped to the compacted parts."""
    delivery_parts = entries.select(*DELIVERY_KEY, inline("parts")).join(
        part_mapping, ["zone", "part"], "left"
    )
    target_part = coalesce("_move.into", "part")
    remapped = delivery_parts.groupBy(*DELIVERY_KEY).agg(
        sort_array(collect_set(struct("zone", target_part.alias("part")))).alias(
            "parts"
        ),
        bool_or(target_part != col("part")).alias("has_moved"),
    )
    return entries.drop("parts").join(remapped.filter("has_moved"), list(DELIVERY_KEY))
