"""Publish the raw zone as valid and invalid datasets, and reconcile them against the raw rows."""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, greatest, lit, when

from lakedock.catalog import CATALOG_COLUMNS, EXPORT_COLUMNS, INVALID, VALID
from lakedock.functions.hashes import checksum
from lakedock.functions.rules import validity_flag, has_image, validity_counts
from lakedock.functions.text import as_published, is_padded
from lakedock.operators.reconcile import require_matching_totals
from lakedock.operators.split import (
    ValidationSplit,
    union_with_flag,
    split,
    split_cached,
    with_flag,
)
from lakedock.session import materialize, resolve_output_folder
from lakedock.sources import storage
from lakedock.sources.readers import read_written_csv, restore_empty_partition_values
from lakedock.sources.sinks import (
    BOUNDED_FILES_LAYOUT,
    ROWS_PER_CSV_FILE,
    Layout,
    write_csv,
)
from lakedock.sources.tables import read_table, table_query, string_schema

_RECONCILE_METRICS = ["n_rows", "checksum"]


def write_split(
    validation_split: ValidationSplit,
    output: str,
    layout: Layout = BOUNDED_FILES_LAYOUT,
) -> None:
    """Write the CSV datasets ``<output>/valid`` and ``<output>/invalid``."""
    for flag, df in zip((VALID, INVALID), validation_split):
        write_csv(df, storage.join(output, flag), layout)


def read_written_split(
    spark: SparkSession, output: str, columns: Sequence[str]
) -> DataFrame:
    """Read the output of ``write_split`` as strings, with a ``flag`` column identifying each record's dataset."""
    schema = string_schema(columns)
    return union_with_flag(
        *(
            read_written_csv(spark, storage.join(output, flag), schema)
            for flag in (VALID, INVALID)
        )
    )


@table_query
def cached_split(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the valid and invalid datasets from a single, cached read of the raw zone."""
    output = resolve_output_folder(spark, tables, output, "sides")
    with split_cached(
        read_table(spark, tables, "catalog_rows").select(*EXPORT_COLUMNS), has_image()
    ) as validation_split:
        write_split(validation_split, output)
    return read_written_split(spark, output, EXPORT_COLUMNS)


def reconcile_split(raw_df: DataFrame, output: str) -> DataFrame:
    """Reconcile the valid and invalid datasets under ``output`` against their input, ``raw_df``.

    Raises unless each dataset contains exactly the expected raw rows of each source, after trimming. Input
    and output are aggregated map-side to counts and checksums, so no data rows are shuffled. Returns, per
    source, the row counts, the number of raw rows altered by trimming, and the number of valid records
    that trimming left without an image.
    """
    group_keys = ["source", "flag"]
    value_columns = [col(name) for name in CATALOG_COLUMNS]
    is_altered = greatest(
        *(is_padded(value) | (value == "") for value in value_columns)
    )
    expected = raw_df.groupBy("source", validity_flag(has_image()).alias("flag")).agg(
        count("*").alias("n_rows"),
        checksum(*map(as_published, value_columns)).alias("checksum"),
        count_if(is_altered).alias("n_altered"),
    )
    written_df = restore_empty_partition_values(
        read_written_split(raw_df.sparkSession, output, [*CATALOG_COLUMNS, "source"]),
        "source",
    )
    actual = written_df.groupBy(*group_keys).agg(
        count("*").alias("n_rows"),
        checksum(*value_columns).alias("checksum"),
        count_if((col("flag") == VALID) & col("image").isNull()).alias("n_image_lost"),
    )
    expected = materialize(expected, "expected")
    actual = materialize(actual, "found")
    require_matching_totals(
        expected,
        actual,
        group_keys,
        _RECONCILE_METRICS,
        f"The sides under {output} differ from the raw rows",
    )

    def count_with_flag(flag: str) -> Column:
        return F.sum(when(col("flag") == flag, col("n_rows")).otherwise(0))

    return (
        actual.join(
            expected.select(*group_keys, col("n_rows").alias("n_raw"), "n_altered"),
            group_keys,
        )
        .groupBy("source")
        .agg(
            F.sum("n_raw").alias("n_raw"),
            count_with_flag(VALID).alias("n_valid"),
            count_with_flag(INVALID).alias("n_invalid"),
            F.sum("n_altered").alias("n_altered"),
            F.sum("n_image_lost").alias("n_image_lost"),
        )
    )


@table_query
def zone_reconciliation(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish the valid and invalid datasets partitioned by source, and verify that they cover every raw row."""
    output = resolve_output_folder(spark, tables, output, "sides")
    raw_df = read_table(spark, tables, "catalog_rows").select(
        *CATALOG_COLUMNS, "source"
    )
    layout = Layout(
        folders=["source"], gather=True, max_rows_per_file=ROWS_PER_CSV_FILE
    )
    write_split(split(raw_df, has_image()), output, layout)
    return reconcile_split(raw_df, output)


def _measure_seconds(action: Callable[[], object]) -> float:
    start = time.perf_counter()
    action()
    return time.perf_counter() - start


@table_query
def split_strategy_comparison(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Benchmark two filtered writes against one shuffled write partitioned by flag.

    The first scans the input twice and the second shuffles it once; which is cheaper depends on the
    cluster. Raises unless both layouts contain the same valid and invalid rows.
    """
    output = resolve_output_folder(spark, tables, output, "strategies")
    separate_path = storage.join(output, "two_outputs")
    flagged_path = storage.join(output, "one_flagged_output")
    raw_df = read_table(spark, tables, "catalog_rows")
    n_files = max(2, spark.sparkContext.defaultParallelism)
    flagged_layout = Layout(
        folders=["flag"], n_files=n_files, max_rows_per_file=ROWS_PER_CSV_FILE
    )

    durations = {
        "two_outputs": _measure_seconds(
            lambda: write_split(split(raw_df, has_image()), separate_path)
        ),
        "one_flagged_output": _measure_seconds(
            lambda: write_csv(
                with_flag(raw_df, has_image()), flagged_path, flagged_layout
            )
        ),
    }
    written_dfs = {
        "two_outputs": read_written_split(spark, separate_path, raw_df.columns),
        "one_flagged_output": read_written_csv(
            spark, flagged_path, string_schema([*raw_df.columns, "flag"])
        ),
    }
    separate_stats, flagged_stats = (
        materialize(
            df.agg(
                *validity_counts(col("flag") == VALID),
                checksum(*map(col, df.columns)).alias("checksum"),
            ).withColumns(
                {"strategy": lit(strategy), "seconds": lit(durations[strategy])}
            ),
            "tally",
        )
        for strategy, df in written_dfs.items()
    )
    require_matching_totals(
        separate_stats,
        flagged_stats,
        [],
        _RECONCILE_METRICS,
        "The two layouts hold different rows",
    )
    return separate_stats.unionByName(flagged_stats).select(
        "strategy", "n_valid", "n_invalid", "seconds"
    )
