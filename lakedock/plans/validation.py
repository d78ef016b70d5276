"""Stricter validation jobs: per-source rules, a delivery quality gate, type checks and malformed line quarantine.

Each job writes its datasets to the folder ``output`` (by default a new one under the shared folder) and
overwrites the results of any earlier run. Outputs are Parquet, so rejected rows are preserved unchanged.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    array_contains,
    array_except,
    coalesce,
    col,
    concat_ws,
    from_csv,
    lit,
    size,
    when,
)

from lakedock.catalog import CATALOG_COLUMNS, DELIVERY_KEY, QUARANTINE, RAW_COLUMNS
from lakedock.functions.csv_line import is_well_formed, malformed_reason
from lakedock.functions.headers import column_name_array
from lakedock.functions.numbers import (
    is_invalid_price,
    is_invalid_size,
    to_price,
    to_size,
)
from lakedock.functions.rules import (
    validity_flag,
    has_image,
    normalize_required_columns,
    validity_counts,
)
from lakedock.functions.text import is_blank, null_if_empty, strip_trailing_cr
from lakedock.operators.reconcile import require_same_rows
from lakedock.operators.split import split
from lakedock.plans.run import log
from lakedock.session import materialize, resolve_output_folder
from lakedock.sources import storage
from lakedock.sources.readers import read_parquet, restore_empty_partition_values
from lakedock.sources.sinks import PARALLEL_LAYOUT, Layout, write_parquet
from lakedock.sources.tables import read_table, table_query, string_schema

HELD = "held"
PASSED = "passed"


def _concat_matching_names(conditions: dict[str, Column]) -> Column:
    """Return the comma-separated names whose condition is true, or null if there are none."""
    return null_if_empty(
        concat_ws(
            ",", *(when(condition, name) for name, condition in conditions.items())
        )
    )


def _write_and_reload(
    df: DataFrame, path: str, layout: Layout = PARALLEL_LAYOUT
) -> DataFrame:
    write_parquet(df, path, layout)
    return read_parquet(df.sparkSession, path, df.schema)


def validate_rules(feed_rules: DataFrame) -> DataFrame:
    """Return each source's ``required`` columns and any ``unknown`` ones, which make its rule invalid."""
    rules = feed_rules.select(
        "source", normalize_required_columns(col("required_columns")).alias("required")
    )
    return rules.withColumn(
        "unknown", array_except("required", column_name_array(CATALOG_COLUMNS))
    )


def apply_rules(df: DataFrame, rules: DataFrame) -> DataFrame:
    """Add ``flag`` and ``missing`` columns using each source's rule, dropping sources whose rule is invalid."""
    required = coalesce("required", array(lit("image")))
    missing = _concat_matching_names(
        {
            name: col(name).isNull() & array_contains(required, name)
            for name in CATALOG_COLUMNS
        }
    )
    return (
        df.join(rules, "source", "left")
        .filter(col("unknown").isNull() | (size("unknown") == 0))
        .select(
            *df.columns,
            validity_flag(missing.isNull()).alias("flag"),
            missing.alias("missing"),
        )
    )


@table_query
def rule_driven_split(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Validate each source's rows against its own required columns, recording the reason for each rejection.

    Writes ``broken_rules`` first, then ``rows`` partitioned by flag and source.
    """
    output = resolve_output_folder(spark, tables, output, "rules")
    rules = validate_rules(read_table(spark, tables, "feed_rules"))
    broken_rules_path = storage.join(output, "broken_rules")
    if n_broken := write_parquet(rules.filter(size("unknown") > 0), broken_rules_path):
        log.warning(
            "%d sources require unknown columns and are not published, see %s",
            n_broken,
            broken_rules_path,
        )

    flagged_df = apply_rules(read_table(spark, tables, "catalog_rows"), rules)
    written_df = _write_and_reload(
        flagged_df,
        storage.join(output, "rows"),
        Layout(folders=["flag", "source"], gather=True),
    )
    return restore_empty_partition_values(written_df, "source").select(
        *flagged_df.columns
    )


def evaluate_deliveries(df: DataFrame, feed_rules: DataFrame) -> DataFrame:
    """Compute each delivery's share of invalid rows and whether it exceeds its source's threshold."""
    # Spark orders NaN above every number, so a NaN threshold passes every delivery, as a null one does.
    verdict = when(col("invalid_share") > col("max_invalid_share"), HELD).otherwise(
        PASSED
    )
    return (
        df.groupBy(*DELIVERY_KEY)
        .agg(*validity_counts(has_image()))
        .withColumn("invalid_share", col("n_invalid") / col("n_rows"))
        .join(feed_rules.select("source", "max_invalid_share"), "source", "left")
        .select(
            *DELIVERY_KEY,
            "n_rows",
            "n_invalid",
            "invalid_share",
            "max_invalid_share",
            verdict.alias("verdict"),
        )
    )


@table_query
def delivery_quality_gate(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine entire deliveries with too many rows missing an image, and publish the rest.

    Writes ``verdicts``, then ``rows`` in a single pass with the partitions ``zone=valid``, ``zone=invalid``
    and ``zone=quarantine``.
    """
    output = resolve_output_folder(spark, tables, output, "gate")
    raw_df = read_table(spark, tables, "catalog_rows")
    verdicts = evaluate_deliveries(raw_df, read_table(spark, tables, "feed_rules"))
    verdicts = _write_and_reload(verdicts, storage.join(output, "verdicts"))

    # Materialize the held deliveries separately so that Spark broadcasts them when they are small enough.
    held_df = materialize(
        verdicts.filter(col("verdict") == HELD).select(*DELIVERY_KEY, "verdict"), "held"
    )
    zone = when(col("verdict").isNotNull(), QUARANTINE).otherwise(
        validity_flag(has_image())
    )
    routed_df = raw_df.join(held_df, list(DELIVERY_KEY), "left").select(
        *RAW_COLUMNS, zone.alias("zone")
    )
    write_parquet(routed_df, storage.join(output, "rows"), Layout(folders=["zone"]))
    return verdicts


def parse_numeric_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"size": to_size(col("size")), "price": to_price(col("price"))}
    )


@table_query
def typed_catalog(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Cast the valid rows' sizes and prices to numeric types, and quarantine the rows that fail to parse.

    Writes ``typed`` and ``quarantine``; the latter keeps the original strings and adds an ``errors`` column.
    """
    output = resolve_output_folder(spark, tables, output, "typed")
    valid_df = split(read_table(spark, tables, "catalog_rows"), has_image()).valid
    errors = {
        "size": is_invalid_size(col("size")),
        "price": is_invalid_price(col("price")),
    }
    parseable_df, unparseable_df = split(valid_df, ~errors["size"] & ~errors["price"])
    typed_df = _write_and_reload(
        parse_numeric_columns(parseable_df), storage.join(output, "typed")
    )
    quarantined_df = _write_and_reload(
        unparseable_df.withColumn("errors", _concat_matching_names(errors)),
        storage.join(output, QUARANTINE),
    )
    combined_df = typed_df.unionByName(
        parse_numeric_columns(quarantined_df), allowMissingColumns=True
    )
    return combined_df.select(*DELIVERY_KEY, "product_id", "size", "price", "errors")


def quarantine_malformed_lines(lines: DataFrame, output: str) -> DataFrame:
    """Parse a file's well-formed ``lines`` into ``rows`` and write the malformed ones to ``quarantine``.

    Raises unless every non-blank line ends up in exactly one of the two. Returns the quarantined lines.
    """
    line_text = strip_trailing_cr(col("line"))
    non_blank_df = lines.filter(~is_blank(col("line")))
    well_formed_df, malformed_df = split(
        non_blank_df, is_well_formed(line_text, CATALOG_COLUMNS)
    )
    parsed_df = well_formed_df.select(
        "line_no", from_csv(line_text, string_schema(CATALOG_COLUMNS)).alias("row")
    )

    rows_df = _write_and_reload(
        parsed_df.select("line_no", "row.*"), storage.join(output, "rows")
    )
    malformed_df = malformed_df.withColumn(
        "reason", malformed_reason(line_text, CATALOG_COLUMNS)
    )
    quarantined_df = _write_and_reload(malformed_df, storage.join(output, QUARANTINE))
    written_line_numbers = rows_df.select("line_no").unionByName(
        quarantined_df.select("line_no")
    )
    require_same_rows(
        non_blank_df.select("line_no"),
        written_line_numbers,
        "Lines were lost or doubled",
    )
    return quarantined_df


@table_query
def malformed_line_quarantine(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Quarantine, with a reason, the lines that a permissive read would silently pad, truncate or misparse."""
    output = resolve_output_folder(spark, tables, output, "lines")
    return quarantine_malformed_lines(
        read_table(spark, tables, "catalog_lines"), output
    )
