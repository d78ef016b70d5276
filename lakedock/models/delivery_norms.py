"""Anomaly detection for deliveries, using per-source baselines.

A delivery's features are its size, the interval since the previous delivery, its time of day and the
null rate of each column. A source's baseline for a feature is the median and interquartile range (IQR),
which are robust to a few broken deliveries. Sources with little history shrink toward the global spread.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    asin,
    avg,
    coalesce,
    col,
    cos,
    count,
    hour,
    hypot,
    inline,
    lit,
    log,
    log1p,
    minute,
    percentile_approx,
    sin,
    sqrt,
    struct,
    substring_index,
    when,
)

from lakedock.catalog import CATALOG_COLUMNS, DELIVERY_KEY
from lakedock.functions.times import seconds_between
from lakedock.operators.ranking import max_row_per_key
from lakedock.operators.running import (
    LastNonNull,
    RunningSum,
    assign_range_blocks,
    with_running_aggregates,
)
from lakedock.operators.skew import SkewedKeys
from lakedock.session import materialize, resolve_output_folder
from lakedock.sources.readers import read_parquet
from lakedock.sources.sinks import write_parquet
from lakedock.sources.tables import read_table, table_query

# The standard threshold for a robust z-score (Iglewicz and Hoaglin, 1993).
ANOMALY_THRESHOLD = 3.5

# The interquartile range of a normal distribution, in standard deviations.
_IQR_PER_STDDEV = 1.349

# The weight of the global spread, as an equivalent number of a source's own deliveries.
_GLOBAL_PRIOR_WEIGHT = 5

# Noise floors that apply even to a perfectly regular source: 10% of the size or interval,
# about an hour in the time of day, and a few nulls per thousand rows.
_SIZE_NOISE = 0.1
_TIME_NOISE = 0.25
_SHARE_NOISE = 0.02


def extract_delivery_features(df: DataFrame) -> DataFrame:
    """Return one row per delivery and feature (``trait``), with its ``value`` and expected random ``noise``.

    Values use variance-stabilizing transforms: log for sizes and intervals, and arcsine square root
    for null rates. The time of day is encoded cyclically as a cosine and a sine.
    """
    n_rows = col("n_rows")
    delivered_at = col("delivered_at")
    deliveries = df.groupBy(*DELIVERY_KEY).agg(
        F.max(delivered_at).alias("delivered_at"),
        count("*").alias("n_rows"),
        *(avg(col(name).isNull().cast("int")).alias(name) for name in CATALOG_COLUMNS),
    )
    deliveries = materialize(deliveries, "deliveries")
    order_by = ["delivered_at", "file_name"]
    deliveries = SkewedKeys(deliveries, ["source"]).with_block(deliveries, order_by)
    lagged_df = with_running_aggregates(
        deliveries, ["source"], order_by, {"previous_at": LastNonNull(delivered_at)}
    )

    def build_feature(name: str, value: Column, noise: Column | float) -> Column:
        return struct(
            lit(name).alias("trait"), value.alias("value"), lit(noise).alias("noise")
        )

    angle = (hour(delivered_at) + minute(delivered_at) / 60) * (2 * math.pi / 24)
    features = array(
        build_feature("size", log(n_rows), _SIZE_NOISE),
        build_feature(
            "pause",
            log1p(seconds_between(col("previous_at"), delivered_at) / 3600),
            _SIZE_NOISE,
        ),
        build_feature("time_of_day/x", cos(angle), _TIME_NOISE),
        build_feature("time_of_day/y", sin(angle), _TIME_NOISE),
        *(
            build_feature(
                f"null_{name}",
                asin(sqrt(name)),
                hypot(0.5 / sqrt(n_rows), lit(_SHARE_NOISE)),
            )
            for name in CATALOG_COLUMNS
        ),
    )
    return lagged_df.select(
        *DELIVERY_KEY, "delivered_at", "n_rows", inline(features)
    ).filter(col("value").isNotNull())


def fit_baselines(features: DataFrame) -> DataFrame:
    """Compute each feature's median (``usual``) and ``spread`` per source. Global baselines have a null source."""
    quartiles = col("quartiles")
    summaries = (
        features.groupingSets([["source", "trait"], ["trait"]], "source", "trait")
        .agg(
            count("*").alias("n"),
            percentile_approx("value", [0.25, 0.5, 0.75]).alias("quartiles"),
        )
        .select(
            "source",
            "trait",
            "n",
            quartiles[1].alias("usual"),
            (quartiles[2] - quartiles[0]).alias("span"),
        )
    )
    summaries = materialize(summaries, "quartiles")
    global_iqrs = summaries.filter(col("source").isNull()).select(
        "trait", col("span").alias("lake_span")
    )
    source_weight = col("n") / (col("n") + _GLOBAL_PRIOR_WEIGHT)
    iqr = sqrt(
        source_weight * col("span") ** 2 + (1 - source_weight) * col("lake_span") ** 2
    )
    return summaries.join(global_iqrs, "trait").select(
        "source", "trait", "usual", (iqr / _IQR_PER_STDDEV).alias("spread")
    )


def score_deliveries(features: DataFrame, baselines: DataFrame) -> DataFrame:
    """Rank deliveries by ``score``, the largest absolute robust z-score among their features.

    ``reason`` names that feature and ``direction`` indicates how it deviates from the baseline. Sources
    without a baseline fall back to the global one.
    """
    baseline = struct("usual", "spread")
    source_baselines = baselines.filter(col("source").isNotNull()).select(
        "source", "trait", baseline.alias("own")
    )
    global_baselines = baselines.filter(col("source").isNull()).select(
        "trait", baseline.alias("lake")
    )
    baseline = coalesce("own", "lake")
    z_score = (col("value") - baseline.usual) / hypot(baseline.spread, col("noise"))
    feature_scores = (
        features.join(source_baselines, ["source", "trait"], "left")
        .join(global_baselines, "trait")
        .select(
            *DELIVERY_KEY,
            "delivered_at",
            "n_rows",
            F.abs(z_score).alias("score"),
            substring_index("trait", "/", 1).alias("reason"),
            when(col("trait").contains("/"), "off")
            .when(z_score > 0, "high")
            .otherwise("low")
            .alias("direction"),
        )
    )
    max_scores = materialize(
        max_row_per_key(feature_scores, DELIVERY_KEY, ["score", "reason"]), "scores"
    )
    order_by = ["score", *DELIVERY_KEY]
    ranked = with_running_aggregates(
        assign_range_blocks(max_scores, order_by),
        [],
        order_by,
        {"rank": RunningSum(lit(1))},
        include_current=True,
        descending=True,
    )
    return ranked.select(
        "rank", *max_scores.columns, (col("score") > ANOMALY_THRESHOLD).alias("unusual")
    )


@table_query
def unusual_deliveries(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rank all deliveries by deviation from their source's baseline size, timing and null rates.

    The baselines are saved to ``output``, so that new deliveries can be scored before they are published.
    """
    output = resolve_output_folder(spark, tables, output, "norms")
    features = materialize(
        extract_delivery_features(read_table(spark, tables, "catalog_rows")), "traits"
    )
    write_parquet(fit_baselines(features), output)
    return score_deliveries(features, read_parquet(spark, output))
