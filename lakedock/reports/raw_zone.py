"""Queries that apply the image validation rule to the raw zone: valid rows, invalid rows and their counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from lakedock.functions.rules import has_image, validity_counts
from lakedock.operators.split import split, with_flag
from lakedock.sources.readers import read_parquet
from lakedock.sources.tables import read_table, table_path, table_query


@table_query
def parquet_scan(spark: SparkSession, tables: str) -> DataFrame:
    """Read the entire raw zone using the schema stored in its Parquet files."""
    return read_parquet(spark, table_path(tables, "catalog_rows"))


@table_query
def filter_valid(spark: SparkSession, tables: str) -> DataFrame:
    """Return rows with a non-null image. Blank strings and the literal string "NULL" count as valid."""
    return split(read_table(spark, tables, "catalog_rows"), has_image()).valid


@table_query
def filter_invalid(spark: SparkSession, tables: str) -> DataFrame:
    """Return rows whose image is null."""
    return split(read_table(spark, tables, "catalog_rows"), has_image()).invalid


@table_query
def validity_flag(spark: SparkSession, tables: str) -> DataFrame:
    """Return all rows with a ``flag`` column indicating whether each is valid."""
    return with_flag(read_table(spark, tables, "catalog_rows"), has_image())


@table_query
def row_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Count total, valid and invalid rows in a single pass over one column."""
    return read_table(spark, tables, "catalog_rows").agg(*validity_counts(has_image()))
