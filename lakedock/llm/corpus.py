"""Helpers for reading corpus tables and for keying, joining and filtering documents."""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    coalesce,
    col,
    count,
    count_if,
    lit,
    pmod,
    shiftright,
    struct,
    when,
    xxhash64,
)

from lakedock.session import materialize_with_metrics
from lakedock.sources import storage
from lakedock.sources.tables import table_path

# Composite key that identifies a document. It sorts documents by id, with null ids last.
DOC_KEY = ["doc", "tie"]

_SMALL_FILE_BYTES = 64 * 2**20
_MAX_DOC_ID = 2**63 - 1

# Maximum number of 16-byte keys to broadcast. Above this, a Bloom filter of this many 64-bit words is broadcast.
_MAX_BROADCAST_ROWS = 4_000_000


def read_corpus_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read a table from ``tables_dir``. A single small file would be one task, so repartition it across all cores."""
    path = table_path(tables_dir, name)
    df = spark.read.parquet(storage.escape_glob(path))
    if (
        storage.is_file(spark, path)
        and storage.get_size_and_mtime(spark, path)[0] <= _SMALL_FILE_BYTES
    ):
        return df.repartition(spark.sparkContext.defaultParallelism, df.columns[0])
    return df


def text_or_empty(name: str = "text") -> Column:
    return coalesce(col(name).cast("string"), lit(""))


def doc_key_columns() -> list[Column]:
    """Derive ``DOC_KEY`` from ``doc_id`` and ``text``. It is never null and distinguishes texts that share an id."""
    doc_id = col("doc_id").cast("bigint")
    tiebreaker = when(doc_id.isNull(), xxhash64(text_or_empty())).otherwise(
        F.hash(text_or_empty())
    )
    return [coalesce(doc_id, lit(_MAX_DOC_ID)).alias("doc"), tiebreaker.alias("tie")]


def select_keyed_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` (with nulls replaced by empty strings) and ``DOC_KEY``."""
    return docs.select("doc_id", text_or_empty().alias("text"), *doc_key_columns())


def select_keyed_rows(docs: DataFrame) -> DataFrame:
    """Select ``DOC_KEY`` and nest all original columns in the struct ``row`` to avoid name collisions."""
    return docs.select(struct("*").alias("row"), *doc_key_columns())


def with_bloom_filter_match(
    df: DataFrame, build_df: DataFrame, key_hash: Column, n_cells: int
) -> DataFrame:
    """Add ``may_match``: true for rows whose 64-bit ``key_hash`` occurs in ``build_df``, plus a few false positives.

    The Bloom filter is broadcast and has at most ``n_cells`` 64-bit words, regardless of the size of ``build_df``.
    """
    cell = pmod(shiftright(key_hash, 18), n_cells).alias("_cell")
    bit_positions = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in (0, 6, 12)
    )
    bit_masks = (
        call_function("shiftleft", lit(1).cast("bigint"), position)
        for position in bit_positions
    )
    bits = reduce(lambda acc, mask: acc.bitwiseOR(mask), bit_masks)
    bloom_filter = build_df.groupBy(cell).agg(bit_or(bits).alias("_bits"))
    joined = df.select("*", cell).join(broadcast(bloom_filter), "_cell", "left")
    return joined.withColumn(
        "may_match", col("_bits").bitwiseAND(bits).eqNullSafe(bits)
    ).drop("_cell", "_bits")


def drop_by_keys(
    docs: DataFrame, drop_keys: DataFrame, duplicate_keys: DataFrame | None = None
) -> DataFrame:
    """Remove rows of ``docs`` whose ``DOC_KEY`` is in ``drop_keys``, and deduplicate those in ``duplicate_keys``.

    If given, ``duplicate_keys`` must contain every retained key that has multiple rows. Small key sets are broadcast
    directly, and large ones as a Bloom filter. Either way, rows with other keys are not shuffled, except for the
    filter's false positives.
    """
    flagged_keys = drop_keys.select(*DOC_KEY, lit(True).alias("goes"))
    if duplicate_keys is not None:
        flagged_keys = flagged_keys.union(duplicate_keys.select(*DOC_KEY, lit(False)))
    flagged_keys, metrics = materialize_with_metrics(
        flagged_keys, "decided", n=count("*"), n_repeated=count_if(~col("goes"))
    )
    keyed_df = select_keyed_rows(docs)
    if metrics["n"] <= _MAX_BROADCAST_ROWS and not metrics["n_repeated"]:
        return keyed_df.join(broadcast(flagged_keys), DOC_KEY, "left_anti").select(
            "row.*"
        )
    keyed_df = with_bloom_filter_match(
        keyed_df, flagged_keys, xxhash64(*DOC_KEY), _MAX_BROADCAST_ROWS
    )
    retained_df = keyed_df.filter("may_match").join(
        flagged_keys.filter("goes"), DOC_KEY, "left_anti"
    )
    if metrics["n_repeated"]:
        retained_df = retained_df.dropDuplicates(DOC_KEY)
    return (
        keyed_df.filter(~col("may_match"))
        .select("row.*")
        .union(retained_df.select("row.*"))
    )


def null_safe_left_join(
    df: DataFrame, lookup: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left join ``df`` with ``lookup`` on ``keys`` using null-safe equality, adding the lookup's non-key columns."""
    aliases = {name: f"_lookup_{name}" for name in keys}
    condition = reduce(
        operator.and_,
        (col(name).eqNullSafe(col(alias)) for name, alias in aliases.items()),
    )
    return df.join(lookup.withColumnsRenamed(aliases), condition, "left").drop(
        *aliases.values()
    )


def compute_num_groups(spark: SparkSession, n_rows: int, rows_per_group: int) -> int:
    """Return enough groups to stay within ``rows_per_group`` and to fill the shuffle partitions evenly."""
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(-(-n_rows // rows_per_group), 4 * n_partitions)
