"""Distributed file listing, inspection and moves, using DataFrames with one row per file."""

from __future__ import annotations

from collections.abc import Callable, Iterable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    concat,
    concat_ws,
    count_if,
    lit,
    replace,
    sha2,
    substring_index,
    url_decode,
    when,
)
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from lakedock.catalog import DELIVERY_KEY
from lakedock.functions.text import matches_glob
from lakedock.session import materialize_with_metrics
from lakedock.sources import file_tasks, storage
from lakedock.sources.clients import (
    HADOOP_CONF_PREFIXES,
    FileClient,
    get_file_system_id,
)
from lakedock.sources.readers import create_small_df

LISTING_SCHEMA = "source string, file_name string, path string, n_bytes bigint, modified_at timestamp_ntz"

# Columns that identify a version of a file.
VERSION = ("n_bytes", "modified_at")

# Larger files are split into blocks of this size and read by multiple tasks.
BLOCK_BYTES = 8 * 2**20

# Staging directory in the archive for unverified copies, nested too deep to appear in source directory listings.
PARTIAL_COPIES_FOLDER = "_incoming/partial"


def map_rows(
    df: DataFrame,
    row_func: Callable[[FileClient, dict], Iterable[dict]],
    schema: StructType,
    rows_per_batch: int = 10_000,
) -> DataFrame:
    """Apply ``row_func`` to each row on the executors, passing a client with the session's storage settings."""
    hadoop_conf = storage.get_hadoop_settings(df.sparkSession, HADOOP_CONF_PREFIXES)
    return df.mapInArrow(
        file_tasks.for_each_row(
            row_func, to_arrow_schema(schema), hadoop_conf, rows_per_batch
        ),
        schema,
    )


def _repartition_files(files_df: DataFrame, *keys: str) -> DataFrame:
    """Repartition files across all cores regardless of source, since cost depends on file count rather than size."""
    return files_df.repartition(
        files_df.sparkSession.sparkContext.defaultParallelism, *(keys or ["path"])
    )


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    return StructType([*df.schema.toNullable(), *StructType.fromDDL(extra_ddl)])


def _create_client(spark: SparkSession) -> FileClient:
    return FileClient(storage.get_hadoop_settings(spark, HADOOP_CONF_PREFIXES))


def _entries(dirs_df: DataFrame) -> DataFrame:
    schema = StructType.fromDDL(f"{LISTING_SCHEMA}, is_file boolean")
    return map_rows(dirs_df.select("source", "path"), file_tasks.list_folder, schema)


def _describe_files(files_df: DataFrame) -> DataFrame:
    return map_rows(_repartition_files(files_df), file_tasks.describe, files_df.schema)


def list_file_names(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """List files matching ``pattern`` in the source directories under ``root``, without per-file requests.

    Each directory's task streams names in batches and sets ``VERSION`` only if the listing provides it. Per-file
    requests run after a shuffle, in ``list_files`` or ``inspect_files``, so a source with many files uses all cores.
    """
    root = storage.qualify_path(spark, root)
    sources = [
        (name, storage.join(root, name))
        for name, is_file, _ in _create_client(spark).entries(root)
        if not is_file
    ]
    entries_df = _entries(create_small_df(spark, sources, "source string, path string"))
    return entries_df.where(
        col("is_file") & matches_glob(col("file_name"), pattern)
    ).drop("is_file")


def list_files(spark: SparkSession, root: str, pattern: str = "*") -> DataFrame:
    """List files matching ``pattern`` in the source directories under ``root``, including hidden and empty files."""
    return _describe_files(list_file_names(spark, root, pattern))


def list_files_recursive(spark: SparkSession, path: str) -> DataFrame:
    """List the file at ``path``, or all files under that directory, with the same schema as ``list_files``.

    The tree is traversed breadth-first, listing each level in parallel. The result is backed by intermediate tables.
    """
    path = storage.qualify_path(spark, path)
    dirs_df = create_small_df(
        spark, [(None, path.rpartition("/")[2], path, None, None)], LISTING_SCHEMA
    )
    if _create_client(spark).info(path).is_file:
        return _describe_files(dirs_df)
    file_dfs, metrics = [], {"folders": 1}
    while metrics["folders"]:
        level_df, metrics = materialize_with_metrics(
            _entries(dirs_df), "listing", folders=count_if(~col("is_file"))
        )
        file_dfs.append(level_df.where("is_file").drop("is_file"))
        dirs_df = _repartition_files(level_df.where(~col("is_file")))
    return _describe_files(reduce(DataFrame.unionByName, file_dfs))


def delivery_path(spark: SparkSession, root: str) -> Column:
    """Build each delivery's path under a ``root`` that contains source directories, such as the archive."""
    return concat_ws(
        "/", lit(storage.qualify_path(spark, root).rstrip("/")), *DELIVERY_KEY
    )


def is_same_file_system(spark: SparkSession, path: str, other_path: str) -> bool:
    return get_file_system_id(storage.qualify_path(spark, path)) == get_file_system_id(
        storage.qualify_path(spark, other_path)
    )


def find_changed_files(files_df: DataFrame) -> DataFrame:
    """Return the files that no longer exist or whose size or modification time changed since listing."""
    return map_rows(
        _repartition_files(files_df), file_tasks.keep_changed, files_df.schema
    )


def inspect_files(
    files_df: DataFrame, archive_dir: str | None = None, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Add ``archived`` and, for unarchived files, ``codec``, ``header``, ``has_rows`` and ``read_error``.

    ``header`` is the first line, or null for an empty file. Compressed files and files of at most ``block_bytes``
    are read in full, which detects corruption anywhere in them and sets ``most_commas``, the maximum per line.
    Each name is looked up in the archive instead of listing it, so the cost does not grow with the archive.
    """
    archive_path = (
        lit(None).cast("string")
        if archive_dir is None
        else delivery_path(files_df.sparkSession, archive_dir)
    )
    extra_ddl = "archived boolean, codec string, header string, has_rows boolean, most_commas bigint, read_error string"
    input_df = _repartition_files(files_df).withColumns(
        {"archive_path": archive_path, "block_bytes": lit(block_bytes)}
    )
    return map_rows(input_df, file_tasks.inspect, extend_schema(files_df, extra_ddl))


def with_archived_flag(deliveries_df: DataFrame, archive_dir: str) -> DataFrame:
    """Add ``archived``: whether the archive contains a file with the delivery's source and file name."""
    input_df = _repartition_files(deliveries_df, *DELIVERY_KEY).withColumn(
        "archive_path", delivery_path(deliveries_df.sparkSession, archive_dir)
    )
    return map_rows(
        input_df,
        file_tasks.look_in_archive,
        extend_schema(deliveries_df, "archived boolean"),
    )


def with_first_line(files_df: DataFrame) -> DataFrame:
    """Add ``header``: the decoded bytes up to the first LF, or null for an empty file."""
    return map_rows(
        _repartition_files(files_df),
        file_tasks.read_first_line,
        extend_schema(files_df, "header string"),
    )


def with_sha256(files_df: DataFrame) -> DataFrame:
    """Add ``sha256``: the lowercase hex digest of each file's raw bytes."""
    return map_rows(
        _repartition_files(files_df),
        file_tasks.digest,
        extend_schema(files_df, "sha256 string"),
    )


def read_line_blocks(blocks_df: DataFrame) -> DataFrame:
    """Add the ``lines`` of each ``path`` that begin in the byte range [``start``, ``end``), and their count."""
    schema = extend_schema(blocks_df, "n_lines bigint, lines array<string>")
    return map_rows(
        _repartition_files(blocks_df, "path", "start"),
        file_tasks.read_block,
        schema,
        rows_per_batch=4,
    )


def move_files(
    files_df: DataFrame, archive_dir: str, originals_dir: str, *, by_copy: bool = False
) -> DataFrame:
    """Move each file to its source's archive when the result is evaluated. ``problem`` holds any failure reason.

    Moves are idempotent and never overwrite an archived file. If a rename is not possible, or ``by_copy`` is set,
    the file is copied, read back and verified by SHA-256 before it is renamed to its final archive path. The
    original is then moved to ``originals_dir``, which must be on its own file system. Nothing is deleted.
    """
    spark = files_df.sparkSession
    staging_prefix = storage.join(
        storage.qualify_path(spark, archive_dir), PARTIAL_COPIES_FOLDER, ""
    )
    move_cols = {
        "target": delivery_path(spark, archive_dir),
        # The staging name depends only on the target, so a retry overwrites any partial copy from an interrupted run.
        "partial": concat(
            lit(staging_prefix), sha2(concat_ws("/", *DELIVERY_KEY), 256)
        ),
        "aside": delivery_path(spark, originals_dir),
        "by_copy": lit(by_copy),
    }
    return map_rows(
        _repartition_files(files_df).withColumns(move_cols),
        file_tasks.move,
        extend_schema(files_df, "problem string"),
    )


def decode_path(encoded: Column) -> Column:
    """Decode a percent-encoded path reported by a Spark scan into the actual storage path."""
    decoded = url_decode(replace(encoded, lit("+"), lit("%2B")))
    return when(encoded.contains("%"), decoded).otherwise(encoded)


def delivery_key_from_path(path: Column) -> list[Column]:
    """Extract ``source`` and ``file_name`` from the last two segments of a path."""
    return [
        substring_index(substring_index(path, "/", -2), "/", 1).alias("source"),
        substring_index(path, "/", -1).alias("file_name"),
    ]
