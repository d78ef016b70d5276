"""A single table of all deliveries with schema evolution: each new header name adds a column."""

from __future__ import annotations

import re
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    posexplode,
    size,
    struct,
    transform,
    when,
)

from lakedock.catalog import DELIVERY_KEY, RAW
from lakedock.functions import headers
from lakedock.functions.text import column
from lakedock.operators.batches import BatchLimits, iter_batches
from lakedock.plans.run import Run, log, log_success
from lakedock.session import (
    Scratch,
    limit_listing_parallelism,
    materialize_with_metrics,
)
from lakedock.sources import storage
from lakedock.sources.feeds import Feed, scan_columns
from lakedock.sources.files import inspect_files, list_file_names
from lakedock.sources.merged_table import MergedTable
from lakedock.sources.readers import create_empty_df
from lakedock.sources.sinks import write_parquet
from lakedock.sources.tables import string_schema

# The columns that trace a row to its delivery.
LINEAGE_COLUMNS = ("_source", "_file_name")

ALL_FILES_FEED = Feed(pattern="*")

_DELIVERY_COLUMNS = list(DELIVERY_KEY)


def stored_name(name: str) -> str:
    """Return a column's stored name, prefixed with an underscore if it could collide with ``LINEAGE_COLUMNS``."""
    return f"_{name}" if re.fullmatch("_+(source|file_name)", name) else name


@dataclass(frozen=True)
class EvolvingTable:
    """A Parquet table under ``path`` with ``LINEAGE_COLUMNS`` and a string column for every header name seen so far.

    Column names come from ``headers.deduplicate_header_names``. Each batch of files is written to an immutable
    folder with only its own columns; all other columns read as null. A metadata table of the loaded files and their
    column names serves as both schema and commit log, so no Parquet footers are read to infer the schema.
    Only a single writer is supported.
    """

    path: str

    def load(
        self,
        spark: SparkSession,
        folder: str,
        load_number: int | None = None,
        feed: Feed = ALL_FILES_FEED,
        limits: BatchLimits = BatchLimits(),
    ) -> int:
        """Incrementally load new files from the source folders under ``folder`` and return the number loaded.

        Files are recorded under ``load_number``, which defaults to the next number. Only the pattern and dialect of
        ``feed`` affect the result. Files without a header are ignored; files that cannot be fully read are logged and
        left for a later load. No files are moved, and an interrupted or repeated load never duplicates rows.
        """
        with Run(f"load of {folder} into {self.path}") as run, run.stage(RAW), Scratch(
            spark
        ):
            loaded_files = self.files(spark)
            has_header = size("names") > 0
            load_number = (
                load_number or (loaded_files.agg(F.max("load")).first()[0] or 0) + 1
            )
            new_files = list_file_names(spark, folder, feed.pattern).join(
                loaded_files, _DELIVERY_COLUMNS, "left_anti"
            )
            new_files = inspect_files(new_files, block_bytes=feed.block_bytes)
            files, metrics = materialize_with_metrics(
                new_files.withColumn(
                    "names", headers.deduplicate_header_names(col("header"))
                ),
                "files",
                n_files=count_if(has_header),
                n_bytes=F.sum(when(has_header, col("n_bytes"))),
                n_unreadable=count("read_error"),
            )
            batches = iter_batches(
                files.filter(has_header),
                metrics["n_files"],
                metrics["n_bytes"] or 0,
                limits,
            )
            n_corrupt = sum(self._add(batch, load_number, feed) for batch in batches)
            if n_unreadable := n_corrupt + metrics["n_unreadable"]:
                log.warning("%d files could not be read to their end", n_unreadable)
            return metrics["n_files"] - n_corrupt

    def files(self, spark: SparkSession) -> DataFrame:
        """Return each loaded delivery with its ``load``, the ``batch`` containing its rows and its column ``names``."""
        return self._files.unfolded(spark).rows

    def read(self, spark: SparkSession) -> DataFrame:
        """Read all rows, with columns ordered by first appearance."""
        files = self.files(spark)
        return self._rows_of(files, _first_load_per_column(files))

    def fill_counts(self, spark: SparkSession) -> DataFrame:
        """Count total rows (``n_rows``) and non-null values (``n_filled``) per non-empty delivery and column."""
        files = self.files(spark)
        first_loads = _first_load_per_column(files)
        column_stats = (
            struct(lit(name), lit(load), count(column(stored_name(name))))
            for name, load in first_loads
        )
        column_stats = array(*column_stats).cast(
            "array<struct<column_name:string,first_load:int,n_filled:bigint>>"
        )
        counts = (
            self._rows_of(files, first_loads)
            .groupBy(*LINEAGE_COLUMNS)
            .agg(count("*"), column_stats)
        )
        counts = counts.toDF(*DELIVERY_KEY, "n_rows", "filled").select(
            "*", inline("filled")
        )
        return counts.select(
            *DELIVERY_KEY, "column_name", "first_load", "n_rows", "n_filled"
        )

    @property
    def _files(self) -> MergedTable:
        schema = (
            "source string, file_name string, load int, batch int, names array<string>"
        )
        return MergedTable(
            storage.join(self.path, "_files"),
            schema,
            lambda files: files.hint("rebalance"),
        )

    def _folder(self, batch: int) -> str:
        return storage.join(self.path, f"batch-{batch}")

    def _rows_of(
        self, files: DataFrame, first_loads: list[tuple[str, int]]
    ) -> DataFrame:
        spark = files.sparkSession
        schema = string_schema(
            [*LINEAGE_COLUMNS, *(stored_name(name) for name, _ in first_loads)]
        )
        if not (batches := files.select("batch").distinct().collect()):
            return create_empty_df(spark, schema)
        with limit_listing_parallelism(spark):
            return spark.read.schema(schema).parquet(
                *(storage.escape_glob(self._folder(batch)) for (batch,) in batches)
            )

    def _add(self, files: DataFrame, load_number: int, feed: Feed) -> int:
        """Write and commit one batch, and return the number of corrupt files in it."""
        batch = self._files.unfolded(files.sparkSession).n_writes + 1
        names = sorted(
            name for (name,) in files.select(explode("names")).distinct().collect()
        )
        positional_names = [f"column_{index}" for index in range(len(names))]

        def write_batch(rows: DataFrame) -> int:
            renamed_rows = rows.select(*DELIVERY_KEY, *positional_names).toDF(
                *LINEAGE_COLUMNS, *map(stored_name, names)
            )
            return write_parquet(renamed_rows, self._folder(batch))

        positions = transform(
            lit(names), lambda name: (array_position("names", name) - 1).cast("int")
        )
        n_rows, corrupt_files, n_corrupt = scan_columns(
            files.withColumn("positions", positions),
            positional_names,
            feed,
            write_batch,
        )
        loaded_files = files.join(
            corrupt_files, _DELIVERY_COLUMNS, "left_anti"
        ).withColumns({"load": lit(load_number), "batch": lit(batch)})
        self._files.merge(loaded_files.select(*DELIVERY_KEY, "load", "batch", "names"))
        log_success(RAW, n_rows)
        return n_corrupt


def _first_load_per_column(files: DataFrame) -> list[tuple[str, int]]:
    """Return each column name with the load that introduced it, ordered by load and then header position."""
    header_columns = files.select("load", posexplode("names").alias("position", "name"))
    first_seen = (
        header_columns.groupBy("name")
        .agg(F.min(struct("load", "position")).alias("first"))
        .select("first.*", "name")
    )
    return [(name, load) for load, _, name in sorted(first_seen.collect())]
