"""Model evaluation on a time-based holdout set."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit

from lakedock.plans.run import log
from lakedock.sources import storage
from lakedock.sources.sinks import write_parquet

TRAIN_CUTOFF_DATE = "2024-03-01"


def split_by_date(df: DataFrame, cutoff_date: str) -> tuple[DataFrame, DataFrame]:
    """Split into the rows delivered before ``cutoff_date`` and those delivered on or after it."""
    cutoff = lit(cutoff_date).cast("timestamp_ntz")
    return df.filter(col("delivered_at") < cutoff), df.filter(
        col("delivered_at") >= cutoff
    )


def report_holdout_metric(
    spark: SparkSession, output: str, metric_name: str, value: float | None
) -> None:
    """Log a holdout metric and write it to ``<output>/quality``. ``value`` is None if the metric is undefined."""
    log.info("%s on the later rows: %s", metric_name, value)
    metric_df = spark.range(1, numPartitions=1).select(
        lit(value).cast("double").alias(metric_name)
    )
    write_parquet(metric_df, storage.join(output, "quality"))
