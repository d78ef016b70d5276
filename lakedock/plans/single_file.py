"""Ingest a single file: write a Parquet copy, publish its valid and invalid rows, and archive it.

The file sits directly under ingress and all of its columns pass through. For the source ``shop`` and the
file ``catalog.csv`` the outputs are ``<raw>/shop/catalog.parquet``, ``<valid>/shop/catalog.csv`` and
``<invalid>/shop/catalog.csv``, each a folder of part files, and the file is archived as
``<archive>/shop/catalog.csv``.

The move to the archive is the commit point. Until then every write overwrites the output of any earlier
attempt, so an interrupted run is safe to retry. Do not start concurrent runs for the same source.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakedock.catalog import CATALOG_FILE, DELIVERY_KEY, INVALID, OK, SKIPPED, VALID
from lakedock.functions.rules import has_image
from lakedock.operators.reconcile import ReconciliationError
from lakedock.operators.split import union_with_flag, split, with_flag
from lakedock.plans.lake import Lake
from lakedock.plans.run import Run, log, log_success
from lakedock.sources import storage
from lakedock.sources.files import list_files_recursive, move_files, is_same_file_system
from lakedock.sources.lone_files import read_delivery
from lakedock.sources.readers import read_parquet, read_written_csv
from lakedock.sources.sinks import (
    PARALLEL_LAYOUT,
    SINGLE_FILE_LAYOUT,
    Layout,
    write_csv,
    write_parquet,
)
from lakedock.sources.tables import string_schema


@dataclass(frozen=True)
class _OutputSpec:
    """An output dataset's stage name, selector over the raw rows, path and layout."""

    stage: str
    select: Callable[[DataFrame], DataFrame]
    path: str
    layout: Layout


@dataclass(frozen=True)
class FileIngestResult:
    """Ingestion outcome: ``ok`` with the number of rows written per stage, or ``skipped`` with no counts."""

    status: str
    n_rows: dict[str, int]


def output_path(zone: str, source: str, file_name: str = CATALOG_FILE) -> str:
    return storage.join(
        zone,
        storage.validate_path_segment(source),
        storage.validate_path_segment(file_name),
    )


def raw_path(zone: str, source: str, file_name: str = CATALOG_FILE) -> str:
    return output_path(zone, source, file_name.removesuffix(".csv") + ".parquet")


def convert(
    spark: SparkSession,
    csv_path: str,
    parquet_path: str,
    layout: Layout = PARALLEL_LAYOUT,
) -> DataFrame:
    """Convert a CSV file to Parquet, keeping every row and column as strings, and return the copy."""
    with Run(csv_path) as run, run.stage("convert"):
        storage.require_outside_output(spark, csv_path, parquet_path)
        n_read = write_parquet(read_delivery(spark, csv_path), parquet_path, layout)
        log_success("read_csv", n_read)
        parquet_df = read_parquet(spark, parquet_path)
        n_written = parquet_df.count()
        if n_written != n_read:
            raise ReconciliationError(
                f"{n_read} rows were read, but the copy has {n_written}"
            )
        log_success("write_parquet", n_written)
        return parquet_df


def ingest_file(
    spark: SparkSession,
    lake: Lake,
    source: str,
    file_name: str = CATALOG_FILE,
    *,
    rule: Column | None = None,
    single_file: bool = False,
) -> FileIngestResult:
    """Ingest a file into separate valid and invalid outputs, unless it is already archived for ``source``.

    ``rule`` defaults to ``has_image()``. With ``single_file`` each output is one part file, written by
    one task; the raw copy is still written in parallel.
    """
    rule = has_image() if rule is None else rule
    layout = SINGLE_FILE_LAYOUT if single_file else PARALLEL_LAYOUT
    outputs = [
        _OutputSpec(
            VALID,
            lambda df: split(df, rule).valid,
            output_path(lake.valid, source, file_name),
            layout,
        ),
        _OutputSpec(
            INVALID,
            lambda df: split(df, rule).invalid,
            output_path(lake.invalid, source, file_name),
            layout,
        ),
    ]
    return _ingest(spark, lake, source, file_name, outputs)


def ingest_file_flagged(
    spark: SparkSession,
    lake: Lake,
    source: str,
    flagged_zone: str,
    file_name: str = CATALOG_FILE,
    *,
    rule: Column | None = None,
    n_files: int | None = None,
) -> FileIngestResult:
    """Ingest a file into one dataset with the folders ``flag=valid`` and ``flag=invalid``.

    This reads the raw copy once instead of twice. ``n_files`` asks for that many files per flag.
    """
    rule = has_image() if rule is None else rule
    path = output_path(flagged_zone, source, file_name)
    flagged_output = _OutputSpec(
        "flagged",
        lambda df: with_flag(df, rule),
        path,
        Layout(folders=["flag"], n_files=n_files),
    )
    return _ingest(spark, lake, source, file_name, [flagged_output])


def read_raw_copy(
    spark: SparkSession, lake: Lake, source: str, file_name: str = CATALOG_FILE
) -> DataFrame:
    """Read every row of an ingested file, exactly as it was parsed."""
    return read_parquet(spark, raw_path(lake.raw, source, file_name))


def read_file_split(
    spark: SparkSession, lake: Lake, source: str, file_name: str = CATALOG_FILE
) -> DataFrame:
    """Read the records published by ``ingest_file``, with a ``flag`` column identifying their output."""
    schema = read_raw_copy(spark, lake, source, file_name).schema
    zones = (lake.valid, lake.invalid)
    return union_with_flag(
        *(
            read_written_csv(spark, output_path(zone, source, file_name), schema)
            for zone in zones
        )
    )


def read_flagged_file(
    spark: SparkSession,
    lake: Lake,
    source: str,
    flagged_zone: str,
    file_name: str = CATALOG_FILE,
) -> DataFrame:
    """Read the records published by ``ingest_file_flagged``, including the ``flag`` partition column."""
    schema = string_schema(
        [*read_raw_copy(spark, lake, source, file_name).columns, "flag"]
    )
    return read_written_csv(spark, output_path(flagged_zone, source, file_name), schema)


def _archive(spark: SparkSession, lake: Lake, source: str, file_name: str) -> None:
    """Archive the file by renaming it or, across file systems, by copying and verifying it in a Spark task."""
    ingress_path = storage.join(lake.ingress, file_name)
    # Hadoop cannot build the checksum file path for a name with a colon, so those are also renamed in a task.
    if is_same_file_system(spark, lake.ingress, lake.archive) and ":" not in file_name:
        storage.move(spark, ingress_path, output_path(lake.archive, source, file_name))
        return
    file_df = list_files_recursive(spark, ingress_path).withColumn(
        "source", lit(source)
    )
    for result in move_files(file_df, lake.archive, lake.originals_folder).collect():
        if result.problem:
            raise OSError(f"Could not archive {ingress_path}: {result.problem}")


def _ingest(
    spark: SparkSession,
    lake: Lake,
    source: str,
    file_name: str,
    outputs: list[_OutputSpec],
) -> FileIngestResult:
    ingress_path = storage.join(lake.ingress, file_name)
    archive_path = output_path(lake.archive, source, file_name)
    raw_copy_path = raw_path(lake.raw, source, file_name)
    delivery = (
        spark.range(1, numPartitions=1)
        .select(lit(source), lit(file_name))
        .toDF(*DELIVERY_KEY)
    )
    row_counts: dict[str, int] = {}

    with Run(f"{source}/{file_name}", lake.audit) as run:

        def record_success(stage: str, n_written: int) -> None:
            row_counts[stage] = n_written
            log_success(stage, n_written)
            run.audit(delivery, stage, n_rows=n_written)

        with run.stage("guard", delivery):
            if storage.exists(spark, archive_path):
                log.info("ABORTING: %s is already in the archive", archive_path)
                run.audit(
                    delivery, "guard", SKIPPED, detail="name found in the archive"
                )
                return FileIngestResult(SKIPPED, row_counts)
            parsed_df = read_delivery(spark, ingress_path)
            initial_stat = storage.get_size_and_mtime(spark, ingress_path)
            # Resolve the rule against the header so that a missing column fails before any write.
            for output in outputs:
                output.select(parsed_df)
        run.audit(delivery, "guard")

        with run.stage("raw", delivery):
            record_success("raw", write_parquet(parsed_df, raw_copy_path))
            raw_df = read_parquet(spark, raw_copy_path, parsed_df.schema)
        for output in outputs:
            with run.stage(output.stage, delivery):
                record_success(
                    output.stage,
                    write_csv(output.select(raw_df), output.path, output.layout),
                )

        with run.stage("archive", delivery):
            if sum(row_counts[output.stage] for output in outputs) != row_counts["raw"]:
                raise ReconciliationError(
                    f"The published rows don't add up to the raw rows: {row_counts}"
                )
            if storage.get_size_and_mtime(spark, ingress_path) != initial_stat:
                raise OSError(f"{ingress_path} changed during the run")
            _archive(spark, lake, source, file_name)
        log.info("SUCCESS: archive")
        run.audit(delivery, "archive")
    return FileIngestResult(OK, row_counts)
