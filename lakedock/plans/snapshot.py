"""Snapshot a batch or streaming lake into the tables that the reports read."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, xxhash64

from lakedock.catalog import DELIVERY_KEY, OK, RAW, RAW_COLUMNS
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import Manifest
from lakedock.plans.run import log_success, read_audit
from lakedock.session import Scratch, materialize
from lakedock.sources.feeds import CATALOG_FEED
from lakedock.sources.files import list_files, list_files_recursive, with_first_line
from lakedock.sources.lines import read_numbered_lines
from lakedock.sources.readers import create_empty_df
from lakedock.sources.sinks import write_parquet
from lakedock.sources.tables import SCHEMAS, table_path

_DELIVERY_COLUMNS = list(DELIVERY_KEY)


def _file_id(name: str) -> Column:
    return xxhash64("path").alias(name)


def _with_move_times(archived_files: DataFrame, events: DataFrame) -> DataFrame:
    archive_events = events.filter((col("stage") == "archive") & (col("status") == OK))
    move_times = archive_events.groupBy(*DELIVERY_KEY).agg(
        F.min("logged_at").alias("moved_at")
    )
    return archived_files.join(move_times, _DELIVERY_COLUMNS, "left").withColumn(
        "modified_at", coalesce("moved_at", "modified_at")
    )


def _read_catalog_rows(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the raw rows, filling a null ``delivered_at`` with the file's delivery time."""
    if lake.manifest is None:
        return create_empty_df(spark, SCHEMAS["catalog_rows"])
    manifest = Manifest(spark, lake)
    delivery_times = materialize(
        manifest.deliveries().select(
            *DELIVERY_KEY, col("delivered_at").alias("sent_at")
        ),
        "times",
    )
    joined_df = manifest.read(lake.zones(CATALOG_FEED)[RAW]).join(
        delivery_times, _DELIVERY_COLUMNS, "left"
    )
    return joined_df.withColumn(
        "delivered_at", coalesce("delivered_at", "sent_at")
    ).select(*RAW_COLUMNS)


def write_snapshot(
    spark: SparkSession,
    lake: Lake,
    tables: str,
    logs: str | None = None,
    *,
    with_rows: bool = True,
    audited_times: bool = True,
) -> None:
    """Write the lake's current state to the folder ``tables``, overwriting any earlier snapshot.

    Writes ``deliveries``, ``archived_files``, ``run_events``, ``log_lines`` and ``log_files`` (the log file names),
    plus ``delivery_lines`` and ``catalog_rows`` if ``with_rows`` is set. ``logs`` is a log file or a folder of log
    files. All files are included regardless of name or size, and a missing lake location yields an empty table.
    Moving a file preserves its modification time, so with ``audited_times`` the archive time comes from the audit
    table where available. The rule and limit tables are configuration and are managed separately.
    """
    with Scratch(spark):
        ingress_files = materialize(list_files(spark, lake.ingress), "ingress")
        archived_files = materialize(list_files(spark, lake.archive), "archive")
        log_files = (
            materialize(list_files_recursive(spark, logs), "logs")
            if logs
            else ingress_files.limit(0)
        )
        events = (
            read_audit(spark, lake.audit)
            if lake.audit
            else create_empty_df(spark, SCHEMAS["run_events"])
        )
        snapshot_dfs = {
            "deliveries": with_first_line(ingress_files).select(
                _file_id("delivery_id"),
                *DELIVERY_KEY,
                col("modified_at").alias("arrived_at"),
                "header",
            ),
            "archived_files": (
                _with_move_times(archived_files, events)
                if audited_times
                else archived_files
            ).select(*DELIVERY_KEY, col("modified_at").alias("archived_at"), "n_bytes"),
            "run_events": events,
            "log_files": log_files.select(_file_id("log_id"), "file_name"),
            "log_lines": read_numbered_lines(log_files).select(
                _file_id("log_id"), "line_no", "line"
            ),
        }
        if with_rows:
            lines = (
                read_numbered_lines(ingress_files)
                .withColumn("line_no", col("line_no") - 1)
                .filter(col("line_no") > 0)
            )
            snapshot_dfs["delivery_lines"] = lines.select(
                _file_id("delivery_id"), "line_no", "line"
            )
            snapshot_dfs["catalog_rows"] = _read_catalog_rows(spark, lake)
        for table_name, df in snapshot_dfs.items():
            log_success(table_name, write_parquet(df, table_path(tables, table_name)))
