"""Compact the raw zone's small files into one table partitioned by source and month."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    call_function,
    ceil,
    col,
    count,
    count_distinct,
    lit,
    pmod,
    xxhash64,
)

from lakedock.catalog import RAW_COLUMNS
from lakedock.functions.hashes import checksum
from lakedock.functions.times import month_of
from lakedock.operators.reconcile import require_matching_totals
from lakedock.operators.running import RunningSum, with_running_aggregates
from lakedock.session import materialize, resolve_output_folder
from lakedock.sources.readers import read_parquet, restore_empty_partition_values
from lakedock.sources.sinks import Layout, write_parquet
from lakedock.sources.tables import SCHEMAS, read_table, table_query

ROWS_PER_FILE = 1_000_000

_PARTITION_COLUMNS = ["source", "month"]


def _assign_file_numbers(
    rows: DataFrame, partition_sizes: DataFrame, rows_per_file: int
) -> DataFrame:
    """Assign rows to files so that all but one file per partition have exactly ``rows_per_file`` rows.

    Rows are numbered only in partitions that need multiple files, using as many hash buckets as files.
    """
    large_partitions = partition_sizes.filter(col("n_rows") > rows_per_file).select(
        *_PARTITION_COLUMNS, ceil(col("n_rows") / rows_per_file).alias("n_files")
    )
    bucketed_df = rows.join(large_partitions, _PARTITION_COLUMNS).withColumn(
        "block", pmod("row_id", "n_files")
    )
    numbered_df = with_running_aggregates(
        bucketed_df,
        _PARTITION_COLUMNS,
        ["block", "row_id"],
        {"position": RunningSum(lit(1))},
    )
    file_no = call_function("div", col("position"), lit(rows_per_file))
    return numbered_df.select(
        *RAW_COLUMNS, "month", file_no.alias("file_no")
    ).unionByName(
        rows.join(large_partitions, _PARTITION_COLUMNS, "left_anti").select(
            *RAW_COLUMNS, "month", lit(0).alias("file_no")
        )
    )


def compact(
    raw: DataFrame, output: str, rows_per_file: int = ROWS_PER_FILE
) -> DataFrame:
    """Rewrite ``raw``, a Parquet scan, with as few files per partition as ``rows_per_file`` allows.

    Each file has its own writer, regardless of partition size. Raises if a row was lost or duplicated, and
    returns per-partition statistics computed from the written table.
    """
    reconciliation_aggs = [
        count("*").alias("n_rows"),
        checksum(*map(col, RAW_COLUMNS)).alias("checksum"),
    ]
    # The file path and row index distinguish duplicate rows and are deterministic across task retries.
    rows = raw.select(
        *RAW_COLUMNS,
        month_of(col("delivered_at")).alias("month"),
        xxhash64("_metadata.file_path", "_metadata.row_index").alias("row_id"),
    )
    input_stats = materialize(
        rows.groupBy(*_PARTITION_COLUMNS).agg(*reconciliation_aggs), "folders"
    )
    repartitioned_df = (
        _assign_file_numbers(rows, input_stats, rows_per_file)
        .repartition(*_PARTITION_COLUMNS, "file_no")
        .drop("file_no")
        .sortWithinPartitions(*_PARTITION_COLUMNS, "delivered_at", "file_name")
    )
    write_parquet(
        repartitioned_df,
        output,
        Layout(folders=_PARTITION_COLUMNS, max_rows_per_file=rows_per_file),
    )

    written_df = read_parquet(
        raw.sparkSession, output, f"{SCHEMAS['catalog_rows']}, month string"
    )
    delivery_file_stats = (
        restore_empty_partition_values(
            written_df.withColumn("path", col("_metadata.file_path")), "source"
        )
        .groupBy(*_PARTITION_COLUMNS, "file_name", "path")
        .agg(*reconciliation_aggs, count("image").alias("n_valid"))
    )
    output_stats = delivery_file_stats.groupBy(*_PARTITION_COLUMNS).agg(
        F.sum("n_rows").alias("n_rows"),
        F.sum("n_valid").alias("n_valid"),
        count_distinct("file_name").alias("n_deliveries"),
        count_distinct("path").alias("n_files"),
        F.sum("checksum").alias("checksum"),
    )
    output_stats = materialize(output_stats, "folders")
    require_matching_totals(
        input_stats,
        output_stats,
        _PARTITION_COLUMNS,
        ["n_rows", "checksum"],
        f"{output} differs from the raw zone",
    )
    return output_stats.drop("checksum")


@table_query
def raw_zone_compaction(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Rewrite the raw zone partitioned by source and month to enable partition pruning."""
    return compact(
        read_table(spark, tables, "catalog_rows"),
        resolve_output_folder(spark, tables, output, "compacted"),
    )
