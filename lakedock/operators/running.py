"""Running totals and last non-null values over ordered groups of any size.

A plain window sends each group to a single task. Here each group is split into consecutive blocks that
are processed in parallel. A second window, over one summary row per block, carries the result across
blocks.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    asc,
    call_function,
    coalesce,
    col,
    desc,
    last,
    lit,
    max_by,
    min_by,
    spark_partition_id,
    struct,
    when,
)

from lakedock.session import materialize

LINES_PER_BLOCK = 65_536


@dataclass(frozen=True)
class RunningSum:
    """The cumulative sum of ``value``, starting from 0."""

    value: Column

    def of_block(self, sort_key: Column, descending: bool) -> Column:
        return F.sum(self.value)

    @staticmethod
    def over(value: Column, window: WindowSpec) -> Column:
        return F.sum(value).over(window)

    @staticmethod
    def combine(carry_in: Column, in_block: Column) -> Column:
        return coalesce(carry_in, lit(0)) + coalesce(in_block, lit(0))


@dataclass(frozen=True)
class LastNonNull:
    """The last non-null ``value`` so far, or null if there is none."""

    value: Column

    def of_block(self, sort_key: Column, descending: bool) -> Column:
        last_by = min_by if descending else max_by
        return last_by(self.value, when(self.value.isNotNull(), sort_key))

    @staticmethod
    def over(value: Column, window: WindowSpec) -> Column:
        return last(value, ignorenulls=True).over(window)

    @staticmethod
    def combine(carry_in: Column, in_block: Column) -> Column:
        return coalesce(in_block, carry_in)


def line_block_id(line_no: Column) -> Column:
    """Return the ID of the block of consecutive lines that contains ``line_no``."""
    return call_function("div", line_no, lit(LINES_PER_BLOCK))


def assign_range_blocks(df: DataFrame, order_by: Sequence[str]) -> DataFrame:
    """Range-partition by ``order_by`` into roughly equal blocks, and add a non-decreasing ``block`` ID.

    Boundaries follow the data distribution, so a burst of rows at one timestamp is split like any other range.
    They are sampled, so the result is materialized to keep them stable across later reads and retries.
    """
    n_blocks = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return materialize(
        df.repartitionByRange(n_blocks, *order_by).withColumn(
            "block", spark_partition_id()
        ),
        "blocks",
    )


def with_running_aggregates(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[str],
    aggregates: Mapping[str, RunningSum | LastNonNull],
    *,
    include_current: bool = False,
    descending: bool = False,
) -> DataFrame:
    """Add ``aggregates`` as columns, each computed over the preceding rows with the same ``keys``.

    ``df`` must have a ``block`` column that is non-decreasing along ``order_by``, such as the one from
    ``assign_range_blocks``. It may instead be null for an entire group, which is then processed as one block.
    The keys must not be null, and ``order_by`` must be unique within a group.
    """
    direction = desc if descending else asc
    block_keys = [*keys, "block"]
    in_block_window = (
        Window.partitionBy(*block_keys)
        .orderBy(*map(direction, order_by))
        .rowsBetween(
            Window.unboundedPreceding, Window.currentRow if include_current else -1
        )
    )
    preceding_blocks_window = (
        Window.partitionBy(*keys)
        .orderBy(direction("block"))
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    carry_in_df = (
        df.filter(col("block").isNotNull())
        .groupBy(*block_keys)
        .agg(
            *(
                agg.of_block(struct(*order_by), descending).alias(name)
                for name, agg in aggregates.items()
            )
        )
        .select(
            *block_keys,
            *(
                agg.over(col(name), preceding_blocks_window).alias(f"_carried_{name}")
                for name, agg in aggregates.items()
            ),
        )
    )
    return (
        df.withColumns(
            {
                f"_own_{name}": agg.over(agg.value, in_block_window)
                for name, agg in aggregates.items()
            }
        )
        .join(carry_in_df, block_keys, "left")
        .select(
            *df.columns,
            *(
                agg.combine(col(f"_carried_{name}"), col(f"_own_{name}")).alias(name)
                for name, agg in aggregates.items()
            ),
        )
    )
