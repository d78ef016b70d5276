"""Lake zones that store many deliveries as a single table.

``source`` and ``file_name`` are regular columns, so file size follows task size even when deliveries are small.
A task's output is a *part*, stored in the partition ``lake_version=<n>/lake_part=<id>``. Writes are copy-on-write:
a job writes new and changed parts under its own version, never into a directory that is being read. The lake's
manifest records the current version of each part.
"""

from __future__ import annotations

import re
from collections.abc import Iterable
from contextlib import AbstractContextManager
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    call_function,
    lit,
    monotonically_increasing_id,
    pmod,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.types import StructField, StructType

from lakedock.catalog import DELIVERY_KEY
from lakedock.functions.text import column, strip_blanks
from lakedock.session import limit_listing_parallelism, use_default_conf
from lakedock.sources import storage
from lakedock.sources.dialects import CsvDialect
from lakedock.sources.readers import (
    BINARY_FILE_SCHEMA,
    create_empty_df,
    restore_empty_partition_values,
)

VERSION, PART = "lake_version", "lake_part"

# Limits the data rewritten when a small delivery is replaced, and the size of the non-splittable CSV files.
ROWS_PER_PART = 1_000_000

# The digits of a part ID encode its initial version, the task that wrote it, and its index within that task.
_IDS_PER_VERSION, _IDS_PER_TASK = 10**10, 10**3


class PartVersion(NamedTuple):
    """One version of a part."""

    part: int
    version: int

    @property
    def is_first(self) -> bool:
        return self.part // _IDS_PER_VERSION == self.version


def new_part_id(version: int) -> Column:
    """Return the part ID for a row ingested in ``version``. Adjacent rows stay together, which avoids a shuffle."""
    row_index = monotonically_increasing_id() % 2**33
    part_index = call_function("div", row_index, lit(ROWS_PER_PART)) % _IDS_PER_TASK
    return (
        version * _IDS_PER_VERSION
        + spark_partition_id().cast("bigint") * _IDS_PER_TASK
        + part_index
    )


def derived_part_id(version: int) -> Column:
    """Derive a part ID in ``version`` from a row's part in another zone. Rows of the same part stay together."""
    return version * _IDS_PER_VERSION + pmod(xxhash64(PART), _IDS_PER_VERSION)


def use_concurrent_writers(spark: SparkSession) -> AbstractContextManager[None]:
    """Let each task write its few parts concurrently, so Spark does not first sort the rows by partition."""
    return use_default_conf(spark, "spark.sql.maxConcurrentOutputFileWriters", "16")


@dataclass(frozen=True)
class Zone:
    """A table with ``schema`` stored under ``path``, as CSV if ``dialect`` is set and as Parquet otherwise."""

    name: str
    path: str
    schema: str
    dialect: CsvDialect | None = None

    @property
    def layout(self) -> str:
        """A description of the zone's file format and columns."""
        file_format = (
            "Parquet"
            if self.dialect is None
            else "trimmed CSV" if self.dialect.trims else "lossless CSV"
        )
        return f"{file_format} of {', '.join(StructType.fromDDL(self.schema).names).lower()}"

    def folder(self, version: int, part: int | None = None) -> str:
        return storage.join(
            self.path,
            f"{VERSION}={version}",
            *([] if part is None else [f"{PART}={part}"]),
        )

    def read(self, spark: SparkSession, copies: Iterable[PartVersion]) -> DataFrame:
        """Read the given part versions, including the version and part columns. Raises if a directory is missing."""
        paths = [
            storage.escape_glob(self.folder(copy.version, copy.part)) for copy in copies
        ]
        schema = f"{self.schema}, {VERSION} int, {PART} bigint"
        if not paths:
            return create_empty_df(spark, schema)
        reader = (
            spark.read.format("parquet").schema(schema).option("basePath", self.path)
        )
        if self.dialect is not None:
            reader = reader.format("csv").options(
                **self.dialect.read_options, header="true"
            )
        with limit_listing_parallelism(spark):
            records = reader.load(paths)
        return (
            records
            if self.dialect is None
            else restore_empty_partition_values(records, *DELIVERY_KEY)
        )

    def sizes(
        self, spark: SparkSession, copies: Iterable[PartVersion]
    ) -> dict[PartVersion, int]:
        """Return the size in bytes of each part version, without opening its files."""
        paths = [
            storage.escape_glob(self.folder(copy.version, copy.part)) for copy in copies
        ]
        if not paths:
            return {}
        reader = spark.read.format("binaryFile").schema(
            f"{BINARY_FILE_SCHEMA}, {VERSION} int, {PART} bigint"
        )
        with limit_listing_parallelism(spark):
            files = reader.option("basePath", self.path).load(paths)
        return {
            PartVersion(*key): n_bytes
            for *key, n_bytes in files.groupBy(PART, VERSION).sum("length").collect()
        }

    def fitted(self, rows: DataFrame) -> DataFrame:
        """Conform ``rows`` to the zone's schema, keeping the part column. Missing columns are filled with nulls."""
        input_columns = {name.lower() for name in rows.columns}

        def conform_column(field: StructField) -> Column:
            value = (
                column(field.name) if field.name.lower() in input_columns else lit(None)
            ).cast(field.dataType)
            # Trim here because the CSV writer would also trim the source and file names.
            should_trim = (
                self.dialect is not None
                and self.dialect.trims
                and field.name not in DELIVERY_KEY
            )
            return strip_blanks(value) if should_trim else value

        return rows.select(
            *(
                conform_column(field).alias(field.name)
                for field in StructType.fromDDL(self.schema)
            ),
            PART,
        )

    def write(self, rows: DataFrame, version: int) -> list[PartVersion]:
        """Write ``fitted`` rows as ``version``, overwriting any interrupted job's output. Return the written parts."""
        self._write(rows, self.folder(version))
        names = storage.entries(rows.sparkSession, self.folder(version))
        return [
            PartVersion(int(name.removeprefix(f"{PART}=")), version)
            for name in names
            if name.startswith(f"{PART}=")
        ]

    def vacate(
        self, spark: SparkSession, version: int, part: int | None = None
    ) -> None:
        """Complete an overwrite by replacing a version, or one of its parts, with an empty output."""
        self._write(
            create_empty_df(spark, f"{self.schema}, {PART} bigint"),
            self.folder(version, part),
        )

    def stored(self, spark: SparkSession) -> set[PartVersion]:
        """Return all part versions that have a data file in storage, whether or not they are current."""
        paths = storage.glob_paths(spark, self.path, f"{VERSION}=*/{PART}=*/part-*")
        matches = filter(
            None,
            (
                re.search(rf"/{VERSION}=(\d+)/{PART}=(\d+)/[^/]+\Z", path)
                for path in paths
            ),
        )
        return {PartVersion(int(match[2]), int(match[1])) for match in matches}

    def _write(self, rows: DataFrame, folder: str) -> None:
        writer = (
            rows.write.format("parquet")
            .mode("overwrite")
            .option("partitionOverwriteMode", "static")
        )
        if self.dialect is not None:
            writer = writer.format("csv").options(
                **self.dialect.untrimmed().write_options, header="true"
            )
        with use_concurrent_writers(rows.sparkSession):
            writer.partitionBy(PART).save(folder)
