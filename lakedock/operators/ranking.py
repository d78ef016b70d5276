"""Select the top rows per group without shuffling the whole group to one task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import col, desc_nulls_last, row_number


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], n: int
) -> DataFrame:
    """Return the first ``n`` rows per key, sorted by ``order_by``, with a new 1-based ``rank`` column.

    For ``n`` up to ``spark.sql.optimizer.windowGroupLimitThreshold`` (1,000), each task keeps at most
    ``n`` rows per key before the shuffle, so large groups don't cause skew.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= n)


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str]
) -> DataFrame:
    """Return the single row per key with the greatest ``order_by`` values, treating null as lowest."""
    return top_n_per_key(
        df, keys, [desc_nulls_last(name) for name in order_by], 1
    ).drop("rank")
