"""Reports that track product changes across deliveries.

Rows are first reduced to one per product and file or timestamp. The few product keys that are still skewed,
such as a placeholder id, are then split into evenly sized blocks and scanned by separate tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, col, count_distinct, count_if, struct, when

from lakedock.catalog import DELIVERY_KEY, PRODUCT_KEY
from lakedock.functions.rules import validity_flag, has_image
from lakedock.operators.ranking import max_row_per_key
from lakedock.operators.running import LastNonNull, with_running_aggregates
from lakedock.operators.skew import SKEW_THRESHOLD_ROWS, SkewedKeys
from lakedock.operators.split import split
from lakedock.session import resolve_output_folder
from lakedock.sources.readers import read_parquet
from lakedock.sources.sinks import write_parquet
from lakedock.sources.tables import read_table, table_query

# Product attribute columns, in tie-breaking order.
_ATTRIBUTE_COLUMNS = ("image", "name", "brand", "category", "size", "price")


def _filter_product_rows(rows: DataFrame) -> DataFrame:
    return rows.filter(col("product_id").isNotNull())


def _build_image_timeline(rows: DataFrame, crowded_rows: int) -> DataFrame:
    """Return the maximum image value, if any, and whether any row lacked one, per product and delivery time."""
    rows = _filter_product_rows(rows)
    timeline = rows.groupBy(*PRODUCT_KEY, "delivered_at").agg(
        F.max("image").alias("image"), bool_or(~has_image()).alias("rejected")
    )
    return SkewedKeys(rows, PRODUCT_KEY, crowded_rows).with_block(
        timeline, ["delivered_at"]
    )


def count_changes_per_delivery(
    rows: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Compare each product version with the previous one and count the changes per delivery."""
    rows = _filter_product_rows(rows)
    versions = max_row_per_key(
        rows, [*PRODUCT_KEY, "file_name"], ["delivered_at", *_ATTRIBUTE_COLUMNS]
    ).select(
        *PRODUCT_KEY,
        "file_name",
        "delivered_at",
        struct(*_ATTRIBUTE_COLUMNS).alias("now"),
    )
    current = col("now")
    previous = col("before")
    order_by = ["delivered_at", "file_name"]
    versions = SkewedKeys(rows, PRODUCT_KEY, crowded_rows).with_block(
        versions, order_by
    )
    with_previous = with_running_aggregates(
        versions, PRODUCT_KEY, order_by, {"before": LastNonNull(current)}
    )
    return with_previous.groupBy(*DELIVERY_KEY).agg(
        count_if(previous.isNull()).alias("n_new"),
        count_if(current != previous).alias("n_changed"),
        count_if(current == previous).alias("n_unchanged"),
        count_if(
            previous.isNotNull() & previous.image.isNull() & current.image.isNotNull()
        ).alias("n_image_gained"),
        count_if(previous.image.isNotNull() & current.image.isNull()).alias(
            "n_image_lost"
        ),
    )


@table_query
def delivery_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Count new, changed and unchanged products, and images gained or lost, per delivery."""
    return count_changes_per_delivery(read_table(spark, tables, "catalog_rows"))


def build_image_periods(
    rows: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Build each product's SCD Type 2 image history as ``[from_at, to_at)`` periods, including those with no image."""
    # Wrap the image in a struct so that a null is carried forward and compared like any other value.
    image_state = struct("image")
    timeline = _build_image_timeline(rows, crowded_rows)
    timeline = with_running_aggregates(
        timeline, PRODUCT_KEY, ["delivered_at"], {"was": LastNonNull(image_state)}
    )
    period_starts = timeline.filter(~image_state.eqNullSafe(col("was"))).drop("was")
    periods = with_running_aggregates(
        period_starts,
        PRODUCT_KEY,
        ["delivered_at"],
        {"to_at": LastNonNull(col("delivered_at"))},
        descending=True,
    )
    return periods.select(
        *PRODUCT_KEY,
        col("delivered_at").alias("from_at"),
        "to_at",
        "image",
        validity_flag(has_image()).alias("flag"),
    )


@table_query
def image_history(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write each product's image history to Parquet as periods flagged valid or invalid, and return it."""
    output = resolve_output_folder(spark, tables, output, "image-history")
    periods = build_image_periods(read_table(spark, tables, "catalog_rows"))
    write_parquet(periods, output)
    return read_parquet(spark, output, periods.schema)


def recover_images(
    rows: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Return each rejected row with the latest earlier image for the same source and product, if any."""
    candidate = when(
        has_image(),
        struct(
            col("image").alias("recovered_image"),
            col("delivered_at").alias("recovered_from"),
        ),
    )
    timeline = with_running_aggregates(
        _build_image_timeline(rows, crowded_rows),
        PRODUCT_KEY,
        ["delivered_at"],
        {"last": LastNonNull(candidate)},
    )
    join_keys = [*PRODUCT_KEY, "delivered_at"]
    recovered = timeline.filter(col("rejected") & col("last").isNotNull()).select(
        *join_keys, "last.*"
    )
    return (
        split(rows, has_image())
        .invalid.join(recovered, join_keys, "left")
        .select(
            *DELIVERY_KEY,
            "delivered_at",
            "product_id",
            "recovered_image",
            "recovered_from",
        )
    )


@table_query
def image_backfill(spark: SparkSession, tables: str) -> DataFrame:
    """Suggest a backfill for each rejected row: the last image the same source delivered for that product."""
    return recover_images(read_table(spark, tables, "catalog_rows"))


def find_unresolved_rejects(
    rows: DataFrame, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Find products that were rejected after their latest valid row, or that were never valid."""
    valid, rejected = split(_filter_product_rows(rows), has_image())
    rejected = rejected.select(*PRODUCT_KEY, "file_name", "delivered_at")
    last_valid = valid.groupBy(*PRODUCT_KEY).agg(
        F.max("delivered_at").alias("last_valid_at")
    )
    return (
        SkewedKeys(rejected, PRODUCT_KEY, crowded_rows)
        .join(rejected.distinct(), last_valid, "left")
        .filter(
            col("last_valid_at").isNull() | (col("delivered_at") > col("last_valid_at"))
        )
        .groupBy(*PRODUCT_KEY)
        .agg(
            F.min("delivered_at").alias("rejected_since"),
            F.max("delivered_at").alias("last_rejected_at"),
            count_distinct("file_name").alias("n_deliveries"),
            F.max("last_valid_at").alias("last_valid_at"),
        )
    )


@table_query
def open_rejects(spark: SparkSession, tables: str) -> DataFrame:
    """Return products that still lack an image in their latest delivery, with the time the rejections began."""
    return find_unresolved_rejects(read_table(spark, tables, "catalog_rows"))
