"""Look up individual deliveries in a lake using the manifest as an index."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession

from lakedock.catalog import EXPORT_COLUMNS, INVALID
from lakedock.operators.ranking import max_row_per_key
from lakedock.plans.deliveries import publish_rows, read_zone
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import Manifest
from lakedock.session import resolve_output_folder
from lakedock.sources.tables import read_table, table_query


def read_latest_rejects(spark: SparkSession, lake: Lake) -> DataFrame:
    """Read the rejected records of each source's latest delivery (by time, then file name) for its sender to fix.

    The manifest identifies those deliveries and the data files that contain them, so all other files are skipped.
    """
    latest_deliveries = max_row_per_key(
        Manifest(spark, lake).deliveries(), ["source"], ["delivered_at", "file_name"]
    )
    return read_zone(spark, lake, INVALID, deliveries=latest_deliveries).select(
        *EXPORT_COLUMNS
    )


@table_query
def delivery_lookup(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the raw rows to a lake, then look up the rejects of each source's latest delivery via the manifest."""
    lake = replace(
        Lake.under(resolve_output_folder(spark, tables, output, "lake")), audit=None
    )
    publish_rows(read_table(spark, tables, "catalog_rows"), lake)
    return read_latest_rejects(spark, lake)
