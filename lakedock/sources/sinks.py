"""Sinks that overwrite existing output by default. Each returns the number of rows written."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from contextlib import nullcontext
from dataclasses import dataclass
from typing import Literal

from pyspark.sql import DataFrame, Observation
from pyspark.sql.functions import count

from lakedock.operators.dealing import repartition_compressed
from lakedock.session import use_default_conf
from lakedock.sources.dialects import PUBLISHED_DIALECT, CsvDialect


@dataclass(frozen=True)
class Layout:
    """Partitioning and file sizing for a dataset. By default each task writes its own rows without a shuffle.

    Attributes:
        folders: partition columns, whose values are stored in directory names instead of data files.
        n_files: repartition the rows evenly across this many tasks, so that each output partition gets
            up to this many files of similar size. 1 gives a single file.
        gather: rebalance by the partition columns to write few files per partition. Adaptive query
            execution still splits a large partition across several tasks.
        max_rows_per_file: start a new file after this many rows.
        replaces: what to overwrite: ``all`` existing output, only the ``folders`` that receive rows
            (dynamic partition overwrite), or ``nothing`` (append).
    """

    folders: Sequence[str] = ()
    n_files: int | None = None
    gather: bool = False
    max_rows_per_file: int | None = None
    replaces: Literal["all", "folders", "nothing"] = "all"

    def __post_init__(self) -> None:
        if self.gather and self.n_files is not None:
            raise ValueError("Choose either gather or n_files")
        if self.replaces not in ("all", "folders", "nothing"):
            raise ValueError(f"Cannot replace {self.replaces!r}")
        for name in ("n_files", "max_rows_per_file"):
            if (value := getattr(self, name)) is not None and value < 1:
                raise ValueError(f"{name} must be at least 1, not {value}")


# Multiline CSV files are not splittable, so cap the rows per file to keep reads parallel.
ROWS_PER_CSV_FILE = 1_000_000

PARALLEL_LAYOUT = Layout()
BOUNDED_FILES_LAYOUT = Layout(max_rows_per_file=ROWS_PER_CSV_FILE)
SINGLE_FILE_LAYOUT = Layout(n_files=1)


def _write(
    rows: DataFrame,
    path: str,
    file_format: str,
    layout: Layout,
    options: Mapping[str, str],
) -> int:
    if layout.n_files is not None:
        rows = repartition_compressed(rows, layout.n_files)
    elif layout.gather:
        rows = rows.hint("rebalance", *layout.folders)
    # Count rows in the write stage itself, where Spark records each task's count once, even after retries.
    observation = Observation()
    writer = (
        rows.observe(observation, count("*").alias("n_rows"))
        .write.format(file_format)
        .mode("append" if layout.replaces == "nothing" else "overwrite")
        .options(**options)
        .option(
            "partitionOverwriteMode",
            "dynamic" if layout.replaces == "folders" else "static",
        )
        .option("maxRecordsPerFile", layout.max_rows_per_file or 0)
        .partitionBy(*layout.folders)
    )
    # Per-file overhead dominates with many small partitions, so stop AQE coalescing a small shuffle into one task.
    coalesce_conf = use_default_conf(
        rows.sparkSession,
        "spark.sql.adaptive.coalescePartitions.minPartitionSize",
        "16KB",
    )
    with coalesce_conf if layout.folders else nullcontext():
        writer.save(path)
    return observation.get["n_rows"]


def write_parquet(rows: DataFrame, path: str, layout: Layout = PARALLEL_LAYOUT) -> int:
    """Write Parquet, preserving all values and types."""
    return _write(rows, path, "parquet", layout, {})


def write_csv(
    rows: DataFrame,
    path: str,
    layout: Layout = PARALLEL_LAYOUT,
    dialect: CsvDialect = PUBLISHED_DIALECT,
    *,
    header: bool = True,
) -> int:
    """Write CSV, by default with a header in every file. Empty, unpartitioned output is one header-only file."""
    return _write(
        rows,
        path,
        "csv",
        layout,
        {**dialect.write_options, "header": str(header).lower()},
    )
