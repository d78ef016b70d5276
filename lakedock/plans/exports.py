"""Export the raw zone as files: in parallel, partitioned by source or flag, or losslessly.

Each job overwrites ``output`` (by default a new folder under the shared one)
and returns a DataFrame read back from the written files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from lakedock.catalog import CATALOG_COLUMNS, EXPORT_COLUMNS
from lakedock.functions.rules import has_image
from lakedock.operators.split import split, with_flag
from lakedock.session import materialize, resolve_output_folder
from lakedock.sources.dialects import LOSSLESS_DIALECT
from lakedock.sources.readers import (
    list_data_files,
    read_parquet,
    read_written_csv,
    restore_empty_partition_values,
)
from lakedock.sources.sinks import (
    BOUNDED_FILES_LAYOUT,
    ROWS_PER_CSV_FILE,
    Layout,
    write_csv,
    write_parquet,
)
from lakedock.sources.tables import read_table, table_query, string_schema


def _read_export_rows(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, "catalog_rows").select(*EXPORT_COLUMNS)


def write_one_file_per_source(rows: DataFrame, output: str) -> None:
    """Write each source's rows as exactly one CSV file, in the partition folder ``source=<source>``.

    Sources are written in parallel. Each file is written by a single task, which streams rows from
    the shuffle without buffering them; use a ``Layout`` instead when multiple files are acceptable.
    """
    write_csv(rows.repartition("source"), output, Layout(folders=["source"]))


@table_query
def single_file_export(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export rejected rows as one CSV file per source; ``n_files`` is the source's file count."""
    output = resolve_output_folder(spark, tables, output, "rejects")
    rejects = split(_read_export_rows(spark, tables), has_image()).invalid
    write_one_file_per_source(rejects.select("source", *CATALOG_COLUMNS), output)

    files = restore_empty_partition_values(
        list_data_files(spark, output, ["source"]), "source"
    )
    file_counts = materialize(
        files.groupBy("source").agg(count("*").alias("n_files")), "files"
    )
    written_rows = read_written_csv(
        spark, output, string_schema([*CATALOG_COLUMNS, "source"])
    )
    return restore_empty_partition_values(written_rows, "source").join(
        file_counts, "source"
    )


@table_query
def parallel_sink(
    spark: SparkSession,
    tables: str,
    output: str | None = None,
    max_rows_per_file: int = 50_000,
) -> DataFrame:
    """Publish the valid rows as CSV files of bounded size, written in parallel without a shuffle."""
    output = resolve_output_folder(spark, tables, output, "valid")
    valid_rows = split(_read_export_rows(spark, tables), has_image()).valid
    write_csv(valid_rows, output, Layout(max_rows_per_file=max_rows_per_file))
    return read_written_csv(spark, output, valid_rows.schema)


@table_query
def partitioned_sink(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Publish valid and invalid rows in one pass, as a CSV dataset partitioned by flag."""
    output = resolve_output_folder(spark, tables, output, "flagged")
    flagged_rows = with_flag(_read_export_rows(spark, tables), has_image())
    write_csv(
        flagged_rows,
        output,
        Layout(folders=["flag"], max_rows_per_file=ROWS_PER_CSV_FILE),
    )
    return read_written_csv(spark, output, flagged_rows.schema)


@table_query
def balanced_partitioned_sink(
    spark: SparkSession, tables: str, output: str | None = None, n_files: int = 8
) -> DataFrame:
    """Publish ``n_files`` similarly sized files per flag partition, and return file statistics.

    Rows are distributed round-robin rather than by key, so file sizes are not skewed by an uneven
    valid/invalid split, a dominant source or duplicate rows.
    """
    output = resolve_output_folder(spark, tables, output, "flagged")
    flagged_rows = with_flag(_read_export_rows(spark, tables), has_image())
    write_csv(flagged_rows, output, Layout(folders=["flag"], n_files=n_files))

    rows_per_file = (
        read_written_csv(spark, output, flagged_rows.schema)
        .groupBy("flag", "_metadata.file_path")
        .count()
    )
    return rows_per_file.groupBy("flag").agg(
        F.sum("count").alias("n_rows"),
        count("*").alias("n_files"),
        F.max("count").alias("max_file_rows"),
    )


@table_query
def lossless_csv_round_trip(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Export all rows as standard CSV, preserving padding, quotes, backslashes and line breaks.

    Only the distinction between empty strings and nulls is lost, as CSV cannot represent it.
    """
    output = resolve_output_folder(spark, tables, output, "lossless")
    rows = _read_export_rows(spark, tables)
    write_csv(rows, output, BOUNDED_FILES_LAYOUT, LOSSLESS_DIALECT)
    return read_written_csv(spark, output, rows.schema, LOSSLESS_DIALECT)


@table_query
def csv_sink(spark: SparkSession, tables: str, output: str | None = None) -> DataFrame:
    """Publish all rows as CSV with a header, trimming values as in the valid and invalid zones."""
    output = resolve_output_folder(spark, tables, output, "published")
    rows = _read_export_rows(spark, tables)
    write_csv(rows, output, BOUNDED_FILES_LAYOUT)
    return read_written_csv(spark, output, rows.schema)


@table_query
def parquet_sink(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Copy the raw zone to Parquet unchanged, and read the copy back using its stored schema."""
    output = resolve_output_folder(spark, tables, output, "copy")
    write_parquet(read_table(spark, tables, "catalog_rows"), output)
    return read_parquet(spark, output)
