"""A keyed Parquet table whose upsert cost scales with the size of the change rather than the table."""

from __future__ import annotations

import math
import re
from collections.abc import Callable, Iterable
from dataclasses import dataclass
from itertools import count, takewhile
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession

from lakedock.sources import storage
from lakedock.sources.readers import create_empty_df


class _Part(NamedTuple):
    """A committed dataset in directory ``slot`` that covers the writes from ``first`` through ``number``."""

    number: int
    first: int
    slot: int


class UnmergedSnapshot(NamedTuple):
    """A table's rows after ``n_writes`` committed writes, possibly with duplicate keys."""

    rows: DataFrame
    n_writes: int


def _get_active_parts(parts: Iterable[_Part]) -> list[_Part]:
    """Return the parts that have not been superseded. ``parts`` must be sorted newest first."""
    active_parts: list[_Part] = []
    for part in parts:
        if not active_parts or part.number < active_parts[-1].first:
            active_parts.append(part)
    return active_parts


@dataclass(frozen=True)
class MergedTable:
    """A merge-on-read table with one row per key, stored as one Parquet dataset (part) per load.

    ``fold`` is the merge function, which reduces rows of ``schema`` to one per key. It must be commutative,
    associative and idempotent, as keeping the maximum row is, so that late and replayed loads need no
    special handling. Whenever ``fan_in`` parts of similar age accumulate they are compacted into one, so
    reads stay fast and small loads don't rewrite a large table.

    A part is visible only once its commit marker exists, so an interrupted load leaves the table unchanged.
    A superseded part is retained for ``grace`` more writes to let readers finish, and is then overwritten
    by a new one. The number of directories therefore grows only logarithmically with the number of loads.
    Concurrent writers are not supported.
    """

    path: str
    schema: str
    fold: Callable[[DataFrame], DataFrame]
    fan_in: int = 16
    grace: int = 16

    def read(self, spark: SparkSession, among: Column | None = None) -> DataFrame:
        """Read the merged table. The ``among`` filter applies before merging, so it can be pushed down to the scan."""
        return self._read(spark, _get_active_parts(self._parts(spark)), among)

    def unfolded(
        self, spark: SparkSession, n_writes: int | None = None
    ) -> UnmergedSnapshot:
        """Return the unmerged rows of the latest version or version ``n_writes``, for callers that filter first."""
        if n_writes is not None and n_writes not in (
            versions := self.kept_states(spark)
        ):
            raise ValueError(
                f"{self.path} has the versions from {versions[0]} to {versions[-1]}, not {n_writes}"
            )
        parts = [
            part
            for part in self._parts(spark)
            if n_writes is None or part.number <= n_writes
        ]
        return UnmergedSnapshot(
            self._scan(spark, _get_active_parts(parts)), parts[0].number if parts else 0
        )

    def n_writes(self, spark: SparkSession) -> int:
        """Return the number of committed writes without listing any data files."""
        return max((part.number for part in self._parts(spark)), default=0)

    def kept_states(self, spark: SparkSession) -> range:
        """Return the retained versions (write counts), which stay readable while the next write is in progress."""
        latest_version = self.n_writes(spark)
        return range(max(latest_version - self.grace, 0), latest_version + 1)

    def merge(self, rows: DataFrame) -> None:
        """Upsert ``rows``: insert new keys and merge existing keys with their stored rows."""
        spark = rows.sparkSession
        parts = self._add(self.fold(rows), self._parts(spark))
        while len(candidates := self._newest_pile(parts)) >= self.fan_in:
            parts = self._add(
                self._read(spark, candidates), parts, first=candidates[-1].first
            )

    def replace(self, rows: DataFrame) -> None:
        """Overwrite the table with ``rows``, which may be derived from the table itself."""
        self._add(self.fold(rows), self._parts(rows.sparkSession), first=1)

    def compact(self, spark: SparkSession) -> None:
        """Compact the table into a single part, which can be read without a shuffle."""
        parts = self._parts(spark)
        if len(active_parts := _get_active_parts(parts)) > 1:
            self._add(self._read(spark, active_parts), parts, first=1)

    def _folder(self, slot: int) -> str:
        return storage.join(self.path, f"slot-{slot}")

    def _parts(self, spark: SparkSession) -> list[_Part]:
        """List the committed parts, newest first."""
        markers = storage.glob_paths(spark, self.path, "slot-*/_load-*")
        parsed = (
            map(int, re.search(r"slot-(\d+)/_load-(\d+)-from-(\d+)\Z", marker).groups())
            for marker in markers
        )
        return sorted(
            (_Part(number, first, slot) for slot, number, first in parsed), reverse=True
        )

    def _newest_pile(self, parts: list[_Part]) -> list[_Part]:
        """Return the compaction candidates: the latest active parts at or below the newest part's level."""

        def get_level(part: _Part) -> int:
            return int(math.log(part.number - part.first + 1, self.fan_in))

        active_parts = _get_active_parts(parts)
        return list(
            takewhile(
                lambda part: get_level(part) <= get_level(active_parts[0]), active_parts
            )
        )

    def _scan(self, spark: SparkSession, parts: list[_Part]) -> DataFrame:
        if not parts:
            return create_empty_df(spark, self.schema)
        return spark.read.schema(self.schema).parquet(
            *(storage.escape_glob(self._folder(part.slot)) for part in parts)
        )

    def _read(
        self, spark: SparkSession, parts: list[_Part], among: Column | None = None
    ) -> DataFrame:
        df = self._scan(spark, parts)
        df = df if among is None else df.filter(among)
        return df if len(parts) <= 1 else self.fold(df)

    def _add(
        self, rows: DataFrame, parts: list[_Part], first: int | None = None
    ) -> list[_Part]:
        """Commit ``rows`` to a slot that no retained version uses, and return the updated list of parts."""
        version = parts[0].number + 1 if parts else 1
        recent_parts = [part for part in parts if part.number >= version - self.grace]
        used_slots = {
            part.slot
            for part in [*recent_parts, *_get_active_parts(parts[len(recent_parts) :])]
        }
        new_part = _Part(
            version,
            first or version,
            next(slot for slot in count() if slot not in used_slots),
        )
        part_dir = self._folder(new_part.slot)
        rows.write.mode("overwrite").parquet(part_dir)
        storage.make_mark(
            rows.sparkSession,
            storage.join(part_dir, f"_load-{new_part.number}-from-{new_part.first}"),
        )
        return [new_part, *(part for part in parts if part.slot != new_part.slot)]
