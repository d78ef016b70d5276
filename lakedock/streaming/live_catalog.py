"""The live catalog: the latest row for each product, excluding products whose latest row has no image."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakedock.catalog import PRODUCT_KEY, RAW_COLUMNS
from lakedock.functions.rules import has_image
from lakedock.operators.ranking import max_row_per_key
from lakedock.sources.merged_table import MergedTable
from lakedock.sources.tables import SCHEMAS
from lakedock.streaming.runner import start_merge_stream

# Prefer the latest row and, for equal timestamps, a row with an image. The remaining columns are tiebreakers.
_PRECEDENCE_COLUMNS = (
    "delivered_at",
    "image",
    "file_name",
    "name",
    "brand",
    "category",
    "size",
    "price",
)


def latest_rows_table(folder: str) -> MergedTable:
    """Return the table of each product's latest row. Withdrawn products stay as tombstones to block older rows."""
    return MergedTable(
        folder,
        SCHEMAS["catalog_rows"],
        lambda rows: max_row_per_key(rows, PRODUCT_KEY, _PRECEDENCE_COLUMNS),
    )


def start_live_catalog(
    rows: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Upsert and withdraw products as their rows arrive.

    The table is the only state. A state store would have to hold a second copy of the entire catalog.
    """
    products = rows.filter(col("product_id").isNotNull()).select(*RAW_COLUMNS)
    return start_merge_stream(products, latest_rows_table(folder), checkpoint, every)


def read_live_catalog(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest row for each active product."""
    return latest_rows_table(folder).read(spark).filter(has_image())
