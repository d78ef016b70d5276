"""Readers for input files and sink output."""

from __future__ import annotations

from collections.abc import Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, desc, lit, octet_length, replace
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakedock.session import limit_listing_parallelism
from lakedock.sources import storage
from lakedock.sources.dialects import PUBLISHED_DIALECT, CsvDialect
from lakedock.sources.tables import string_schema

BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)

# Spark's CSV parser preallocates this many fields (maxColumns) and fails on a record that has more.
DEFAULT_MAX_FIELDS = 20_480


def estimate_max_fields(spark: SparkSession, path: str, separator: str = ",") -> int:
    """Return an upper bound on the number of fields per line in a CSV file.

    This requires a plain-text scan, at about a tenth of the cost of a conversion. Separators are only counted
    in lines long enough to exceed the default limit.
    """
    n_bytes = octet_length("value")
    long_lines_df = spark.read.text(storage.escape_glob(path)).where(
        n_bytes >= DEFAULT_MAX_FIELDS - 1
    )
    n_separators = (n_bytes - octet_length(replace("value", lit(separator)))).alias("n")
    widest_row = long_lines_df.select(n_separators).orderBy(desc("n")).first()
    return max(DEFAULT_MAX_FIELDS, widest_row.n + 2 if widest_row else 0)


def read_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | None = None,
    *,
    max_fields: int | None = None,
    **options: str,
) -> DataFrame:
    """Read a delivered CSV file as string columns, using its header or a ``schema`` previously derived from it.

    Blank lines are skipped, empty fields are null, short rows are padded and long rows of any width are truncated.
    Each line is one record, so large files are split across tasks. The parser needs an upper bound on the fields
    per line up front; pass ``max_fields`` if it is known to avoid an extra scan.
    """
    limit = max_fields or estimate_max_fields(spark, path, options.get("sep", ","))
    return (
        spark.read.option("maxColumns", limit)
        .options(**options)
        .csv(storage.escape_glob(path), schema, header=True)
    )


def read_parquet(
    spark: SparkSession, path: str, schema: StructType | str | None = None
) -> DataFrame:
    """Read Parquet using ``schema`` if given, otherwise the stored schema.

    Partitioned datasets need ``schema``: it keeps partition values such as ``007`` as strings and
    allows the dataset to be read even if it has no files.
    """
    reader = spark.read if schema is None else spark.read.schema(schema)
    with limit_listing_parallelism(spark):
        return reader.parquet(storage.escape_glob(path))


def read_written_csv(
    spark: SparkSession,
    path: str,
    schema: StructType | str,
    dialect: CsvDialect = PUBLISHED_DIALECT,
) -> DataFrame:
    """Read back a CSV dataset that was written in ``dialect``; ``schema`` includes its partition columns."""
    reader = spark.read.schema(schema).options(**dialect.read_options)
    with limit_listing_parallelism(spark):
        return reader.csv(storage.escape_glob(path), header=True)


def list_data_files(
    spark: SparkSession, path: str, partition_cols: Sequence[str]
) -> DataFrame:
    """List the ``path`` and partition values of each file in a dataset without opening the files."""
    reader = spark.read.format("binaryFile").schema(
        f"{BINARY_FILE_SCHEMA}, {string_schema(partition_cols)}"
    )
    with limit_listing_parallelism(spark):
        files_df = reader.load(storage.escape_glob(path))
    # Without any partition directories, Spark would look for the partition columns inside the files.
    has_partitions = any(
        name.startswith(f"{partition_cols[0]}=")
        for name in storage.entries(spark, path)
    )
    return (
        files_df.select("path", *partition_cols)
        if has_partitions
        else create_empty_df(spark, string_schema(["path", *partition_cols]))
    )


def create_empty_df(spark: SparkSession, schema: str) -> DataFrame:
    """Create a DataFrame that the optimizer can recognize as empty."""
    null_cols = (
        lit(None).cast(field.dataType).alias(field.name)
        for field in StructType.fromDDL(schema)
    )
    return spark.range(1).select(*null_cols).limit(0)


def create_small_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str
) -> DataFrame:
    """Create a DataFrame from a few local rows. Arrow transfers them in one batch and needs no Python task."""
    if not rows:
        return create_empty_df(spark, schema)
    struct = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.table(list(map(list, zip(*rows))), schema=to_arrow_schema(struct)), struct
    )


def restore_empty_partition_values(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Restore empty strings in non-nullable partition columns, since Spark writes them to the null partition."""
    return df.withColumns({name: coalesce(name, lit("")) for name in partition_cols})
