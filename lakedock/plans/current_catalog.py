"""Maintain the current catalog table: the latest record with an image for each product."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit

from lakedock.catalog import PRODUCT_KEY, RAW_COLUMNS
from lakedock.functions.rules import required
from lakedock.operators.ranking import max_row_per_key
from lakedock.session import resolve_output_folder
from lakedock.sources.merged_table import MergedTable
from lakedock.sources.tables import SCHEMAS, read_table, table_query

# Keep the latest row. The other columns break ties, so the result is independent of load order.
_PRECEDENCE_COLUMNS = (
    "delivered_at",
    "file_name",
    "image",
    "name",
    "brand",
    "category",
    "size",
    "price",
)


def catalog_table(folder: str) -> MergedTable:
    """Return the catalog table, which keeps the latest upserted raw row for each product."""
    return MergedTable(
        folder,
        SCHEMAS["catalog_rows"],
        lambda rows: max_row_per_key(rows, PRODUCT_KEY, _PRECEDENCE_COLUMNS),
    )


def upsert(table: MergedTable, updates: DataFrame) -> None:
    """Merge raw rows into ``table``. Rows missing an id or an image are ignored and never delete existing rows."""
    table.merge(updates.filter(required("product_id", "image")).select(*RAW_COLUMNS))


@table_query
def catalog_upsert(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    late_month: str = "2024-02",
) -> DataFrame:
    """Upsert the raw zone into the catalog in three loads: before, after and finally during ``late_month``."""
    table = catalog_table(resolve_output_folder(spark, tables, output, "catalog"))
    rows = read_table(spark, tables, "catalog_rows")
    delivered_at = col("delivered_at")
    start = lit(f"{late_month}-01").cast("timestamp_ntz")
    end = start + expr("INTERVAL 1 MONTH")
    for period_filter in (
        delivered_at < start,
        delivered_at >= end,
        (delivered_at >= start) & (delivered_at < end),
    ):
        upsert(table, rows.filter(period_filter))
    table.compact(spark)
    return table.read(spark)
