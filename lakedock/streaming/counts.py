"""Streaming counts over incoming raw rows.

Spark's state store holds the totals, and the state is small: one row per source and hour, or per source. Each
micro-batch upserts the changed totals into a table. Totals only increase, so the maximum is the latest value.
"""

from __future__ import annotations

from collections.abc import Sequence
from contextlib import AbstractContextManager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import array_contains, col, count, count_if
from pyspark.sql.streaming import StreamingQuery

from lakedock.catalog import CATALOG_COLUMNS
from lakedock.functions.rules import (
    has_image,
    normalize_required_columns,
    validity_counts,
)
from lakedock.functions.times import hour_start
from lakedock.session import overriding
from lakedock.sources.merged_table import MergedTable
from lakedock.streaming.runner import start, start_merge_stream

# Each state partition writes a file per micro-batch, so the default is one partition per core, capped at this value.
STATE_PARTITIONS = 32


def _use_state_partitions(
    spark: SparkSession, n_partitions: int | None
) -> AbstractContextManager[None]:
    """Temporarily set the number of state partitions, which is fixed when a stream first starts."""
    n_partitions = n_partitions or min(
        STATE_PARTITIONS, spark.sparkContext.defaultParallelism
    )
    return overriding(spark, "spark.sql.shuffle.partitions", str(n_partitions))


def _totals_table(
    folder: str, keys: dict[str, str], totals: Sequence[str]
) -> MergedTable:
    schema = ", ".join(
        [
            *(f"{name} {dtype}" for name, dtype in keys.items()),
            *(f"{name} bigint" for name in totals),
        ]
    )
    return MergedTable(
        folder,
        schema,
        lambda rows: rows.groupBy(*keys).agg(*(F.max(c).alias(c) for c in totals)),
    )


def hourly_counts_table(folder: str) -> MergedTable:
    """Return the table of total, valid and invalid row counts per source and delivery hour."""
    keys = {"source": "string", "hour_start": "timestamp_ntz"}
    return _totals_table(folder, keys, ["n_rows", "n_valid", "n_invalid"])


def start_hourly_counts(
    rows: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain valid and invalid row counts per source and hour in ``hourly_counts_table(folder)``."""
    hour = hour_start(col("delivered_at")).alias("hour_start")
    counts = rows.groupBy("source", hour).agg(*validity_counts(has_image()))
    with _use_state_partitions(rows.sparkSession, state_partitions):
        return start_merge_stream(
            counts, hourly_counts_table(folder), checkpoint, every, output_mode="update"
        )


def rule_violations_table(folder: str) -> MergedTable:
    """Return the table of row and null counts per source and required column."""
    return _totals_table(
        folder, {"source": "string", "column_name": "string"}, ["n_rows", "n_missing"]
    )


def start_rule_violations(
    rows: DataFrame,
    feed_rules: DataFrame,
    folder: str,
    checkpoint: str,
    every: str | None = None,
    state_partitions: int | None = None,
) -> StreamingQuery:
    """Maintain null counts for each source's required columns in ``rule_violations_table(folder)``.

    Nulls are counted for all columns and the rules are applied to the aggregates, which avoids a row-level join.
    """
    table = rule_violations_table(folder)
    null_counts = rows.groupBy("source").agg(
        count("*").alias("n_rows"),
        *(count_if(col(name).isNull()).alias(name) for name in CATALOG_COLUMNS),
    )

    def upsert_violations(batch_df: DataFrame, batch_id: int) -> None:
        table.merge(
            batch_df.unpivot(
                ["source", "n_rows"], list(CATALOG_COLUMNS), "column_name", "n_missing"
            )
            .join(feed_rules, "source", "left")
            .filter(
                array_contains(
                    normalize_required_columns(col("required_columns")),
                    col("column_name"),
                )
            )
        )

    with _use_state_partitions(rows.sparkSession, state_partitions):
        return start(
            null_counts, upsert_violations, checkpoint, every, output_mode="update"
        )
