"""The manifest table that tracks a lake's contents, and the transactions that update it atomically.

The manifest has one entry per delivery, listing the parts that contain its records, and one per part of each zone,
giving its current version. Readers open only those part versions. A job writes its output under the next version,
which no entry references yet, and then commits all its entries atomically. If a job fails at any point, readers still
see the previous snapshot and no recovery is needed: the next job reuses the version number and overwrites the output.

Replacing deliveries is copy-on-write and rewrites only the parts that contain them. A part keeps its id, so the
entries of its other deliveries are unchanged. Superseded part versions remain available to in-flight readers until
``clean_lake`` runs. A lake supports one writer at a time.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from datetime import datetime, timezone
from functools import cached_property, reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    coalesce,
    col,
    count,
    inline,
    lit,
    octet_length,
    struct,
    to_json,
)
from pyspark.sql.types import StructType

from lakedock.catalog import DELIVERY_KEY
from lakedock.operators.ranking import max_row_per_key
from lakedock.plans.lake import Lake
from lakedock.session import materialize_with_metrics
from lakedock.sources import storage
from lakedock.sources.merged_table import MergedTable
from lakedock.sources.readers import create_small_df, create_empty_df
from lakedock.sources.zones import PART, VERSION, PartVersion, Zone

# A delivery's validation rule history, oldest first: the rule it was published under, then those of named changes.
_RULES_TYPE = "array<struct<change:string,required:array<string>>>"

# Size, time and batch describe the delivery's file, if a launch ingested one. A delivery is ``as_sent`` while its
# records match that file's rows, ``held`` while they are quarantined, and ``withdrawn`` while it is retracted.
# ``changed_in`` is the version in which its records last changed, ignoring later rewrites that only copied them.
_DELIVERY_ENTRY_SCHEMA = (
    "source string, file_name string, n_bytes bigint, n_rows bigint, n_valid bigint, n_invalid bigint, "
    "modified_at timestamp_ntz, batch int, delivered_at timestamp_ntz, as_sent boolean, held boolean, "
    f"rules {_RULES_TYPE}, parts array<struct<zone:string,part:bigint>>, "
    "withdrawn struct<reason:string,n_rows:bigint>, changed_in int"
)
_PART_ENTRY_SCHEMA = "zone string, part bigint, version int, visible boolean, since timestamp_ntz, layout string"

# Delivery selections up to this size are broadcast; larger ones use a shuffle join.
_MAX_BROADCAST_BYTES = 32 * 2**20


class PartEntry(NamedTuple):
    """The current ``version`` of a zone's part, effective from ``since``; None if the part has no records left.

    A part that is not ``visible`` contains output of an interrupted job that a cleanup found and retained. ``layout``
    is the zone's layout at write time, if known.
    """

    zone: str
    part: int
    version: int | None
    visible: bool = True
    since: datetime | None = None
    layout: str | None = None


def get_part_versions(zone: Zone, entries: Iterable[PartEntry]) -> list[PartVersion]:
    return [
        PartVersion(entry.part, entry.version)
        for entry in entries
        if entry.zone == zone.name and entry.version
    ]


def require_matching_layout(zone: Zone, entries: Iterable[PartEntry]) -> None:
    """Raise if any part was written with another feed's layout, since a rewrite would drop columns or misread it."""
    if mismatched_layouts := {
        entry.layout for entry in entries if entry.zone == zone.name
    } - {zone.layout, None}:
        raise ValueError(
            f"{zone.path} holds {min(mismatched_layouts)}, but this job's feed has {zone.layout}"
        )


def build_rule_entry(required: Sequence[str], change_name: str | None = None) -> Column:
    """Build a ``rules`` array containing only this rule."""
    required_columns = array(*map(lit, sorted({name.lower() for name in required})))
    return array(struct(lit(change_name), required_columns)).cast(_RULES_TYPE)


def new_entry_columns(
    required: Sequence[str], *, as_sent: bool = False, held: bool = False
) -> dict[str, Column]:
    """Return the entry columns shared by all deliveries that are written together."""
    return {
        "as_sent": lit(as_sent),
        "held": lit(held),
        "rules": build_rule_entry(required),
    }


class DeliverySelection:
    """A set of deliveries, one row each, materialized as an intermediate table of known size."""

    def __init__(self, deliveries: DataFrame) -> None:
        self.table, metrics = materialize_with_metrics(
            deliveries,
            "selection",
            count=count("*"),
            n_bytes=F.sum(octet_length(to_json(struct(*deliveries.columns)))),
            first=F.min("file_name"),
            last=F.max("file_name"),
        )
        self.count = metrics["count"]
        self.names = (metrics["first"], metrics["last"])
        self._is_small = (metrics["n_bytes"] or 0) <= _MAX_BROADCAST_BYTES

    def join(self, records: DataFrame, how: str, *columns: Column) -> DataFrame:
        """Join records to the selection's ``columns`` on the delivery key, keeping each part's records co-located."""
        lookup = self.table.select(*DELIVERY_KEY, *columns)
        if self._is_small:
            return records.join(broadcast(lookup), list(DELIVERY_KEY), how)
        joined = records.join(lookup, list(DELIVERY_KEY), how)
        return joined.hint("rebalance", PART) if PART in records.columns else joined


def _get_latest_entries(entries: DataFrame) -> DataFrame:
    """Return the latest entry for each delivery and part.

    Compaction sorts by these keys. File names contain a timestamp, so a lookup of recent ones skips most of the table.
    """
    return max_row_per_key(entries, ["file_name", "source", "zone", "part"], ["commit"])


class Manifest:
    """A snapshot of a lake's manifest, latest or at ``version``. Reads are consistent and ignore later commits."""

    def __init__(
        self, spark: SparkSession, lake: Lake, version: int | None = None
    ) -> None:
        if lake.manifest is None:
            raise ValueError("This needs a lake with a manifest")
        self.spark, self._lake = spark, lake
        self._table = MergedTable(
            lake.manifest,
            f"{_DELIVERY_ENTRY_SCHEMA}, {_PART_ENTRY_SCHEMA}, commit int",
            _get_latest_entries,
        )
        self._entries, self.version = self._table.unfolded(spark, version)
        self._may_be_cleaned = version is not None

    def kept_versions(self) -> range:
        """Return the retained versions, whose entries can still be read."""
        return self._table.kept_states(self.spark)

    def deliveries(self, names: tuple[str, str] | None = None) -> DataFrame:
        """Return each delivery's entry, optionally limited to the inclusive file name range ``names``."""
        file_name = col("file_name")
        return self._deliveries(
            file_name.isNotNull() if names is None else file_name.between(*names)
        )

    def changed_since(self, version: int) -> DataFrame:
        """Return the entries of deliveries whose records changed after ``version``. Older commits are skipped."""
        return self.entered_since(version).filter(col("changed_in") > version)

    def entered_since(self, version: int) -> DataFrame:
        """Return the entries of deliveries whose records changed, or only moved, after ``version``."""
        return self._deliveries(
            col("file_name").isNotNull() & (col("commit") > version)
        )

    def last_batch(self) -> int:
        """Return the number of the last batch published by a launch, or 0 if there is none."""
        return (self.version and self._entries.agg(F.max("batch")).first()[0]) or 0

    @cached_property
    def parts(self) -> list[PartEntry]:
        """All part entries, one per data file, collected because Spark needs the file list to plan a scan."""
        return self._fetch(self._entries)

    def parts_of(self, chosen: DeliverySelection) -> list[PartEntry]:
        """Return the entries of the parts that contain ``chosen`` deliveries, without opening any data files."""
        deliveries = chosen.join(self.deliveries(chosen.names), "left_semi")
        return self._fetch(
            self._entries.join(
                deliveries.select(inline("parts")), ["zone", "part"], "left_semi"
            )
        )

    def copies(
        self, zone: Zone, chosen: DeliverySelection | None = None
    ) -> list[PartVersion]:
        """Return a zone's visible part versions, optionally for ``chosen`` deliveries. Raises if a cleanup deleted any."""
        entries = self.parts if chosen is None else self.parts_of(chosen)
        part_versions = get_part_versions(
            zone, (entry for entry in entries if entry.visible)
        )
        if self._may_be_cleaned and (
            missing_parts := set(part_versions) - zone.stored(self.spark)
        ):
            raise FileNotFoundError(
                f"{len(missing_parts)} data files of version {self.version} are no longer in {zone.path}"
            )
        return part_versions

    def read(self, zone: Zone) -> DataFrame:
        """Read a zone's records, with their version and part."""
        return zone.read(self.spark, self.copies(zone))

    def claim_zones(self) -> None:
        """Create the manifest folder before the first write, and raise if the zones belong to a lost manifest."""
        is_new = not self.version and not storage.exists(
            self.spark, self._lake.manifest
        )
        # An interrupted job may have written the next version, but never the one after it.
        if storage.glob_paths(
            self.spark,
            self._lake.raw,
            "*" if is_new else f"{VERSION}={self.version + 2}",
        ):
            raise ValueError(
                f"{self._lake.raw} was not written under {self._lake.manifest}, and would be replaced"
            )
        if is_new:
            storage.make_folder(self.spark, self._lake.manifest)

    def require_current(self) -> None:
        """Raise if another job has committed the next version, whose folders must not be overwritten."""
        if self._table.n_writes(self.spark) != self.version:
            raise RuntimeError(
                f"Another job has written to {self._lake.manifest} meanwhile"
            )

    def commit(
        self,
        parts: Iterable[PartEntry],
        deliveries: DataFrame | None = None,
        *,
        same_records: bool = False,
    ) -> Manifest:
        """Atomically upsert part and delivery entries, and return the new manifest.

        With ``same_records``, deliveries keep their ``changed_in``, e.g. when they have only moved to other parts.
        """
        now = datetime.now(timezone.utc).replace(tzinfo=None)
        entries = create_small_df(
            self.spark,
            [entry._replace(since=now) for entry in parts],
            _PART_ENTRY_SCHEMA,
        )
        if deliveries is None:
            deliveries = create_empty_df(self.spark, _DELIVERY_ENTRY_SCHEMA)
        if not same_records:
            deliveries = deliveries.withColumn("changed_in", lit(self.version + 1))
        entries = deliveries.to(StructType.fromDDL(_DELIVERY_ENTRY_SCHEMA)).unionByName(
            entries, allowMissingColumns=True
        )
        self.require_current()
        self._table.merge(entries.withColumn("commit", lit(self.version + 1)))
        return Manifest(self.spark, self._lake)

    def forget(self, parts: Sequence[PartEntry]) -> Manifest:
        """Rewrite the manifest as one dataset without ``parts`` and return it. Their files must already be deleted."""
        deleted_parts = create_small_df(
            self.spark, [entry[:2] for entry in parts], "zone string, part bigint"
        )
        self.require_current()
        self._table.replace(
            self._entries.join(deleted_parts, ["zone", "part"], "left_anti")
        )
        return Manifest(self.spark, self._lake)

    def _deliveries(self, among: Column) -> DataFrame:
        entries = self._entries.filter(among).withColumn(
            "changed_in", coalesce("changed_in", "commit")
        )
        return (_get_latest_entries(entries) if self.version > 1 else entries).select(
            StructType.fromDDL(_DELIVERY_ENTRY_SCHEMA).names
        )

    def _fetch(self, entries: DataFrame) -> list[PartEntry]:
        if not self.version:
            return []
        arrow_table = (
            entries.filter(col("zone").isNotNull())
            .select(*PartEntry._fields, "commit")
            .toArrow()
        )
        columns = (
            arrow_table.sort_by("commit").drop_columns("commit").to_pydict().values()
        )
        return list({entry[:2]: PartEntry(*entry) for entry in zip(*columns)}.values())


class Transaction:
    """A pending lake version that removes the ``replaced`` deliveries from each zone it writes.

    ``affected_parts`` are the parts that contain their records; by default they are looked up in the manifest.
    """

    def __init__(
        self,
        manifest: Manifest,
        replaced: DeliverySelection | None = None,
        affected_parts: list[PartEntry] | None = None,
    ) -> None:
        manifest.claim_zones()
        self.manifest = manifest
        self.version = manifest.version + 1
        self._replaced = replaced
        if affected_parts is None:
            affected_parts = (
                manifest.parts_of(replaced)
                if manifest.version and replaced and replaced.count
                else []
            )
        self._holders = affected_parts
        self._written: dict[str, list[PartEntry]] = {}

    def holding(self, zone: Zone) -> DataFrame:
        """Read all records from the zone's parts that contain a replaced delivery."""
        return zone.read(self.manifest.spark, get_part_versions(zone, self._holders))

    def write(self, zone: Zone, rows: DataFrame | None = None) -> list[PartVersion]:
        """Write ``rows`` as new parts and rewrite affected parts without the replaced deliveries. Return the new parts.

        Safe to retry, and multiple zones can be written concurrently.
        """
        affected_parts = {
            entry.part: entry
            for entry in self._holders
            if entry.zone == zone.name and entry.version
        }
        output_dfs = [] if rows is None else [rows]
        if affected_parts:
            require_matching_layout(zone, affected_parts.values())
            output_dfs.append(self._replaced.join(self.holding(zone), "left_anti"))
        if not output_dfs:
            return []
        self.manifest.require_current()
        part_versions = zone.write(
            reduce(DataFrame.union, map(zone.fitted, output_dfs)), self.version
        )
        entries = {
            part: entry._replace(version=None) for part, entry in affected_parts.items()
        }
        layout = zone.layout
        for part, version in part_versions:
            entries[part] = entries.get(
                part, PartEntry(zone.name, part, None)
            )._replace(version=version, layout=layout)
        self._written[zone.name] = list(entries.values())
        return [part_version for part_version in part_versions if part_version.is_first]

    def commit(self, deliveries: DataFrame | None = None) -> Manifest:
        """Atomically make all writes visible to readers, together with the new entries for ``deliveries``."""
        return self.manifest.commit(
            [entry for entries in self._written.values() for entry in entries],
            deliveries,
        )
