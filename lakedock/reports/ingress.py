"""Reports on pending ingress files and their reconciliation with the archive."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_except,
    array_remove,
    coalesce,
    col,
    concat_ws,
    conv,
    count,
    count_if,
    date_add,
    date_sub,
    datediff,
    lead,
    lit,
    octet_length,
    sha2,
    size,
    sort_array,
    struct,
    substring,
    when,
)

from lakedock.catalog import CATALOG_COLUMNS, CATALOG_PATTERN, DELIVERY_KEY
from lakedock.functions import headers
from lakedock.functions.hashes import checksum
from lakedock.functions.text import join_with_commas, matches_glob
from lakedock.functions.times import day_of
from lakedock.operators.running import (
    LastNonNull,
    RunningSum,
    line_block_id,
    with_running_aggregates,
)
from lakedock.operators.skew import SKEW_THRESHOLD_ROWS, SkewedKeys, salted_join
from lakedock.session import materialize
from lakedock.sources.tables import read_table, table_query

_DELIVERY_COLUMNS = list(DELIVERY_KEY)


def filter_unarchived(files: DataFrame, archived: DataFrame) -> DataFrame:
    """Return the ``files`` with no match in ``archived`` on source and file name."""
    return files.join(archived, _DELIVERY_COLUMNS, "left_anti").select(*files.columns)


def with_size_bytes(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Add ``n_bytes``, the size of the header and lines including an LF after each, or 0 if there is no header."""
    body_sizes = lines.groupBy("delivery_id").agg(
        F.sum(octet_length("line") + 1).alias("body_bytes")
    )
    n_bytes = octet_length("header") + 1 + coalesce("body_bytes", lit(0))
    with_body_size = deliveries.join(body_sizes, "delivery_id", "left")
    return with_body_size.select(
        *deliveries.columns, coalesce(n_bytes, lit(0)).alias("n_bytes")
    )


@table_query
def pending_files(spark: SparkSession, tables: str) -> DataFrame:
    """Return ingress files not yet in their source's archive, without filtering by name pattern or size."""
    deliveries = read_table(spark, tables, "deliveries").select(
        "delivery_id", *DELIVERY_KEY, "arrived_at"
    )
    return filter_unarchived(deliveries, read_table(spark, tables, "archived_files"))


@table_query
def header_check(spark: SparkSession, tables: str) -> DataFrame:
    """Check whether each ingress file's header allows it to be validated, and list its missing columns."""
    header_names = col("names")
    missing_columns = array_except(
        headers.column_name_array(CATALOG_COLUMNS), header_names
    )
    return (
        read_table(spark, tables, "deliveries")
        .withColumn("names", headers.normalize_header_names(col("header")))
        .select(
            "delivery_id",
            *DELIVERY_KEY,
            headers.classify_header(header_names, CATALOG_COLUMNS, ["image"]).alias(
                "verdict"
            ),
            size(header_names).alias("n_columns"),
            when(size(header_names) > 0, join_with_commas(missing_columns)).alias(
                "missing"
            ),
        )
    )


@table_query
def header_drift(
    spark: SparkSession, tables: str, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Detect schema drift: deliveries whose column names differ from their source's previous delivery."""
    deliveries = read_table(spark, tables, "deliveries")
    order_by = ["arrived_at", "delivery_id"]
    parsed_headers = (
        deliveries.withColumn("names", headers.normalize_header_names(col("header")))
        .filter(size("names") > 0)
        .select(
            "source",
            "arrived_at",
            "delivery_id",
            array_remove("names", "").alias("names"),
        )
    )
    parsed_headers = SkewedKeys(deliveries, ["source"], crowded_rows).with_block(
        parsed_headers, order_by
    )
    with_previous = with_running_aggregates(
        parsed_headers,
        ["source"],
        order_by,
        {"previous": LastNonNull(struct("delivery_id", "names"))},
    )
    return with_previous.filter(col("names") != col("previous.names")).select(
        "delivery_id",
        "source",
        col("previous.delivery_id").alias("previous_id"),
        join_with_commas(sort_array(array_except("names", "previous.names"))).alias(
            "added"
        ),
        join_with_commas(sort_array(array_except("previous.names", "names"))).alias(
            "removed"
        ),
    )


def _compute_content_digests(lines: DataFrame) -> DataFrame:
    """Compute a 240-bit digest per delivery that depends on line content and order, but not on ``line_no`` values.

    The digest sums the SHA-256 hashes of each line and its position, so a large file can be hashed in parallel.
    """
    line_hashes = lines.select(
        "delivery_id",
        "line_no",
        sha2("line", 256).alias("line_hash"),
        line_block_id(col("line_no")).alias("block"),
    )
    with_position = with_running_aggregates(
        line_hashes, ["delivery_id"], ["line_no"], {"position": RunningSum(lit(1))}
    )
    positional_hashes = with_position.select(
        "delivery_id", sha2(concat_ws(":", "position", "line_hash"), 256).alias("term")
    )

    def sum_hash_segment(start: int) -> Column:
        return F.sum(conv(substring("term", start, 15), 16, 10).cast("decimal(28,0)"))

    return positional_hashes.groupBy("delivery_id").agg(
        struct(*map(sum_hash_segment, (1, 16, 31, 46))).alias("digest")
    )


def find_resent_files(deliveries: DataFrame, lines: DataFrame) -> DataFrame:
    """Find exact duplicates of an earlier delivery from the same source, with the id of the original.

    A cheap order-independent checksum rules out most files without shuffling any lines. The order-sensitive
    digest is computed only for files whose checksum matches another file's.
    """
    checksums = lines.groupBy("delivery_id").agg(
        count("*").alias("n_lines"), checksum(col("line")).alias("bag")
    )
    files = materialize(
        deliveries.filter(col("header").isNotNull()).join(checksums, "delivery_id"),
        "files",
    )
    checksum_keys = ["source", "header", "n_lines", "bag"]
    collisions = (
        files.groupBy(*checksum_keys).count().filter(col("count") > 1).drop("count")
    )
    candidates = materialize(
        salted_join(files, collisions, checksum_keys, "left_semi"), "suspects"
    )

    digests = _compute_content_digests(
        lines.join(candidates, "delivery_id", "left_semi")
    )
    with_digest = materialize(candidates.join(digests, "delivery_id"), "digests")
    digest_keys = [*checksum_keys, "digest"]
    originals = with_digest.groupBy(*digest_keys).agg(
        F.min(struct("arrived_at", "delivery_id"))["delivery_id"].alias("original_id")
    )
    duplicates = salted_join(with_digest, originals, digest_keys).filter(
        col("delivery_id") != col("original_id")
    )
    return duplicates.select("delivery_id", *DELIVERY_KEY, "original_id", "n_lines")


@table_query
def duplicate_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Find files that a source resent under a new name, which deduplication by file name does not catch."""
    return find_resent_files(
        read_table(spark, tables, "deliveries"),
        read_table(spark, tables, "delivery_lines"),
    )


@table_query
def blocked_resends(spark: SparkSession, tables: str) -> DataFrame:
    """Find ingress files blocked by an already archived name. A size mismatch means new content is never ingested."""
    archived = read_table(spark, tables, "archived_files").withColumnRenamed(
        "n_bytes", "archived_bytes"
    )
    blocked = read_table(spark, tables, "deliveries").join(archived, _DELIVERY_COLUMNS)
    return with_size_bytes(blocked, read_table(spark, tables, "delivery_lines")).select(
        "delivery_id",
        *DELIVERY_KEY,
        "n_bytes",
        "archived_bytes",
        "archived_at",
        (col("n_bytes") != col("archived_bytes")).alias("size_differs"),
    )


@table_query
def ingress_backlog(
    spark: SparkSession, tables: str, pattern: str = CATALOG_PATTERN
) -> DataFrame:
    """Report each source's backlog size and oldest pending arrival, and count files that no run will ingest."""
    files = with_size_bytes(
        read_table(spark, tables, "deliveries"),
        read_table(spark, tables, "delivery_lines"),
    )
    archived = read_table(spark, tables, "archived_files").select(
        *DELIVERY_KEY, "archived_at"
    )
    matches_pattern = matches_glob(col("file_name"), pattern)
    is_pending = matches_pattern & col("archived_at").isNull()
    return (
        files.join(archived, _DELIVERY_COLUMNS, "left")
        .groupBy("source")
        .agg(
            count_if(~matches_pattern).alias("n_unmatched"),
            count_if(matches_pattern & ~is_pending).alias("n_blocked"),
            count_if(is_pending).alias("n_pending"),
            F.sum(when(is_pending, col("n_bytes")).otherwise(0)).alias("pending_bytes"),
            F.min(when(is_pending, col("arrived_at"))).alias("oldest_pending_at"),
        )
    )


@table_query
def uncommitted_deliveries(spark: SparkSession, tables: str) -> DataFrame:
    """Find raw zone deliveries whose file was never archived. Readers should skip them and operators retry them."""
    deliveries = (
        read_table(spark, tables, "catalog_rows")
        .groupBy(*DELIVERY_KEY)
        .agg(
            F.max("delivered_at").alias("delivered_at"),
            count("*").alias("n_rows"),
            count("image").alias("n_valid"),
        )
    )
    return filter_unarchived(deliveries, read_table(spark, tables, "archived_files"))


@table_query
def delivery_gaps(spark: SparkSession, tables: str, min_days: int = 3) -> DataFrame:
    """Find gaps of at least ``min_days`` days with no archived file between a source's active days."""
    archived = read_table(spark, tables, "archived_files")
    # One row per source and day, so each window partition is bounded by the number of days.
    active_days = archived.select(
        "source", day_of(col("archived_at")).alias("day")
    ).distinct()
    return (
        active_days.withColumn(
            "next_day", lead("day").over(Window.partitionBy("source").orderBy("day"))
        )
        .select(
            "source",
            date_add("day", 1).alias("gap_start"),
            date_sub("next_day", 1).alias("gap_end"),
            (datediff("next_day", "day") - 1).alias("n_days"),
        )
        .filter(col("n_days") >= min_days)
    )
