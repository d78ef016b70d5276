"""Data quality reports on delivered rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    bool_and,
    bool_or,
    coalesce,
    col,
    count,
    desc,
    length,
    lit,
    lower,
    try_divide,
    unix_date,
    when,
)

from lakedock.catalog import CATALOG_COLUMNS, DELIVERY_KEY
from lakedock.functions.rules import has_image, validity_counts
from lakedock.functions.text import (
    REPLACEMENT_CHARACTER,
    is_blank,
    is_padded,
    strip_blanks,
)
from lakedock.functions.times import day_of
from lakedock.operators.ranking import top_n_per_key
from lakedock.operators.split import with_flag
from lakedock.sources.tables import read_table, table_query

_COUNT_COLUMNS = ("n_rows", "n_valid", "n_invalid")


def _sum_counts() -> list[Column]:
    return [coalesce(F.sum(name), lit(0)).alias(name) for name in _COUNT_COLUMNS]


@table_query
def column_profile(spark: SparkSession, tables: str) -> DataFrame:
    """Profile each catalog column by validity flag: null, blank, padded, corrupt and distinct counts, and max length.

    Values are pre-aggregated, so each distinct value is checked once and frequent values do not cause skew.
    """
    value = col("value")

    def count_rows_where(condition: Column) -> Column:
        return F.sum(when(condition, col("count")).otherwise(0))

    return (
        with_flag(read_table(spark, tables, "catalog_rows"), has_image())
        .unpivot("flag", list(CATALOG_COLUMNS), "column_name", "value")
        .groupBy("flag", "column_name", "value")
        .count()
        .groupBy("flag", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            count_rows_where(value.isNull()).alias("n_null"),
            count_rows_where(is_blank(value)).alias("n_blank"),
            count_rows_where(is_padded(value) & ~is_blank(value)).alias("n_padded"),
            count_rows_where(value.contains(REPLACEMENT_CHARACTER)).alias("n_damaged"),
            count(value).alias("n_distinct"),
            F.max(length(value)).alias("max_length"),
        )
    )


def suspect_image_reason(image: Column) -> Column:
    """Return the reason an image that passes validation is unusable, or null if it is an HTTP(S) URL or null."""

    def matches_trimmed(pattern: str) -> Column:
        return image.rlike(rf"(?i)^[\x00-\x20]*+(?:{pattern})[\x00-\x20]*+\z")

    reason = (
        when(is_blank(image), "blank")
        .when(matches_trimmed("null|none|n/a"), "null_word")
        .otherwise("not_url")
    )
    return when(~matches_trimmed(r"https?://[^\x00-\x20]++"), reason)


@table_query
def suspect_images(spark: SparkSession, tables: str) -> DataFrame:
    """Find valid rows whose image is blank, a null-like string such as "n/a", or not a URL."""
    rows = read_table(spark, tables, "catalog_rows").filter(has_image())
    with_reason = rows.select(
        *DELIVERY_KEY,
        "product_id",
        "image",
        suspect_image_reason(col("image")).alias("reason"),
    )
    return with_reason.filter(col("reason").isNotNull())


@table_query
def repeated_product_ids(spark: SparkSession, tables: str) -> DataFrame:
    """Find duplicate product ids within a delivery, and flag those with both valid and invalid rows."""
    return (
        read_table(spark, tables, "catalog_rows")
        .filter(col("product_id").isNotNull())
        .groupBy(*DELIVERY_KEY, *CATALOG_COLUMNS)
        .count()
        .groupBy(*DELIVERY_KEY, "product_id")
        .agg(
            F.sum("count").alias("n_rows"),
            count("*").alias("n_versions"),
            (bool_or(has_image()) & ~bool_and(has_image())).alias("on_both_sides"),
        )
        .filter(col("n_rows") > 1)
    )


@table_query
def image_coverage_rollup(spark: SparkSession, tables: str) -> DataFrame:
    """Compute the share of rows with an image per source and category, per source, and overall."""
    category_counts = (
        read_table(spark, tables, "catalog_rows")
        .groupBy("source", "category")
        .agg(*validity_counts(has_image()))
    )
    # Avoid rollup(), which triples the rows before aggregating and returns no grand total for an empty table.
    source_counts = category_counts.groupBy("source").agg(*_sum_counts())
    grand_total = category_counts.agg(*_sum_counts())
    return (
        category_counts.withColumn("level", lit("category"))
        .unionByName(
            source_counts.withColumn("level", lit("source")), allowMissingColumns=True
        )
        .unionByName(
            grand_total.withColumn("level", lit("total")), allowMissingColumns=True
        )
        .select(
            "level",
            "source",
            "category",
            *_COUNT_COLUMNS,
            try_divide("n_valid", "n_rows").alias("valid_share"),
        )
    )


@table_query
def daily_invalid_trend(
    spark: SparkSession, tables: str, prior_days: int = 7
) -> DataFrame:
    """Compare each source's daily rejection rate with the preceding ``prior_days`` days to detect broken feeds."""
    daily_counts = (
        read_table(spark, tables, "catalog_rows")
        .groupBy("source", day_of(col("delivered_at")).alias("day"))
        .agg(*validity_counts(has_image()))
    )
    # One row per source and day, so each window partition is bounded by the number of days.
    trailing_window = (
        Window.partitionBy("source")
        .orderBy(unix_date("day"))
        .rangeBetween(-prior_days, -1)
    )
    return daily_counts.select(
        "source",
        "day",
        "n_rows",
        "n_invalid",
        (col("n_invalid") / col("n_rows")).alias("invalid_share"),
        (
            F.sum("n_invalid").over(trailing_window)
            / F.sum("n_rows").over(trailing_window)
        ).alias("prior_share"),
    )


@table_query
def worst_brands(spark: SparkSession, tables: str, n_brands: int = 5) -> DataFrame:
    """Return each source's top brands by rows missing an image, ignoring case and surrounding whitespace."""
    # Aggregate by raw brand value first so that fewer values need normalizing.
    raw_brand_counts = (
        read_table(spark, tables, "catalog_rows")
        .groupBy("source", "brand")
        .agg(*validity_counts(has_image()))
    )
    brand_counts = (
        raw_brand_counts.groupBy(
            "source", lower(strip_blanks(col("brand"))).alias("brand")
        )
        .agg(*_sum_counts())
        .filter((col("n_invalid") > 0) & (col("brand") != ""))
    )
    ranked_brands = top_n_per_key(
        brand_counts, ["source"], [desc("n_invalid"), asc("brand")], n_brands
    )
    return ranked_brands.select("source", "rank", "brand", "n_invalid", "n_rows")
