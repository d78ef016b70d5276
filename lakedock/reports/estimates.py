"""Approximate statistics from fixed-size sketches, and a sample of rejected rows for manual review."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    col,
    count,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    inline,
    lit,
    percentile_approx,
    pmod,
    spark_partition_id,
    when,
    xxhash64,
)

from lakedock.catalog import CATALOG_COLUMNS
from lakedock.functions.numbers import PRICE_TYPE, to_price
from lakedock.functions.rules import has_image
from lakedock.operators.sampling import sample_per_key
from lakedock.operators.split import split, with_flag
from lakedock.sources.tables import read_table, table_query

# 2^15 registers give a standard error of about 0.6%; counts are near-exact at low cardinality.
_HLL_LOG_REGISTERS = 15

# The relative rank error of a quantile is at most 1 / accuracy.
_QUANTILE_ACCURACY = 1000

# A frequent-items sketch that tracks (this value / min_share) images has an error below min_share / 3.
_TRACKED_PER_SHARE = 9
_MAX_SKETCH_SIZE = 1_000_000
_SKETCH_GROUPS = 256


@table_query
def approx_distinct_products(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the distinct product ids by validity flag, per source and for the whole lake (null source)."""
    # Hash the ids because the HLL sketch ignores empty strings, which count as ids here.
    product_hash = when(col("product_id").isNotNull(), xxhash64("product_id"))
    sketches = (
        with_flag(read_table(spark, tables, "catalog_rows"), has_image())
        .groupBy("flag", "source")
        .agg(
            count("*").alias("n_rows"),
            hll_sketch_agg(product_hash, _HLL_LOG_REGISTERS).alias("sketch"),
        )
    )
    return sketches.groupingSets([["source", "flag"], ["flag"]], "source", "flag").agg(
        F.sum("n_rows").alias("n_rows"),
        hll_sketch_estimate(hll_union_agg("sketch")).alias("n_products"),
    )


@table_query
def approx_price_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentiles of well-formed prices, per category and validity flag."""
    # Convert to cents because the sketch uses doubles, which represent whole cents exactly.
    cents = (to_price(col("price")) * 100).cast("bigint")
    quantiles = {"p10": 0.1, "p50": 0.5, "p90": 0.9}
    price_stats = (
        with_flag(read_table(spark, tables, "catalog_rows"), has_image())
        .select("category", "flag", cents.alias("cents"))
        .groupBy("category", "flag")
        .agg(
            count("cents").alias("n_prices"),
            percentile_approx(
                "cents", list(quantiles.values()), _QUANTILE_ACCURACY
            ).alias("cents"),
        )
    )
    quantile_columns = (
        (col("cents")[index].cast("decimal(12,0)") / 100).cast(PRICE_TYPE).alias(name)
        for index, name in enumerate(quantiles)
    )
    return price_stats.filter(col("n_prices") > 0).select(
        "category", "flag", "n_prices", *quantile_columns
    )


@table_query
def frequent_images(
    spark: SparkSession, tables: str, min_share: float = 0.0015
) -> DataFrame:
    """Find likely placeholder images: those used by roughly ``min_share`` or more of the valid rows.

    Most images occur only a few times, so an exact count would shuffle nearly the whole column. Instead,
    each task builds one sketch, sized by ``min_share``, and the sketches are merged in two stages. An image
    with at least 4/3 of ``min_share`` is always reported, and one with less than 2/3 never is. Falls back
    to exact counts if ``min_share`` would require a sketch larger than Spark supports.
    """
    if not 0 < min_share <= 1:
        raise ValueError(f"min_share must be above 0 and at most 1, not {min_share}")
    images = split(read_table(spark, tables, "catalog_rows"), has_image()).valid.select(
        "image"
    )
    sketch_size = math.ceil(_TRACKED_PER_SHARE / min_share)
    if sketch_size > _MAX_SKETCH_SIZE:
        image_counts = images.groupBy("image").agg(count("*").alias("n_rows"))
        return image_counts.filter(
            col("n_rows") >= images.agg(count("*")).scalar() * min_share
        )

    def approx_top_k(step: str, column_name: str) -> Column:
        return call_function(f"approx_top_k_{step}", col(column_name), lit(sketch_size))

    sketch = (
        images.withColumn("group", pmod(spark_partition_id(), lit(_SKETCH_GROUPS)))
        .groupBy("group")
        .agg(count("*").alias("n"), approx_top_k("accumulate", "image").alias("sketch"))
        # Without a grouping key, a task with no input would emit an empty sketch, which makes Spark fail.
        .groupBy(lit(True))
        .agg(F.sum("n").alias("n"), approx_top_k("combine", "sketch").alias("sketch"))
    )
    return (
        sketch.select("n", inline(approx_top_k("estimate", "sketch")))
        .filter(col("count") >= col("n") * min_share)
        .select(col("item").alias("image"), col("count").alias("n_rows"))
    )


@table_query
def reject_review_sample(
    spark: SparkSession, tables: str, size: int = 20, seed: int = 42
) -> DataFrame:
    """Return a uniform sample of each source's rejected rows, deterministic for a given input and seed."""
    rejected_rows = split(
        read_table(spark, tables, "catalog_rows"), has_image()
    ).invalid.drop("image")
    totals = rejected_rows.groupBy("source").agg(count("*").alias("n_invalid"))
    output_columns = (name for name in CATALOG_COLUMNS if name != "image")
    sampled_rows = sample_per_key(rejected_rows, ["source"], size, seed)
    return sampled_rows.join(totals, "source").select(
        "source", "n_invalid", "file_name", *output_columns
    )
