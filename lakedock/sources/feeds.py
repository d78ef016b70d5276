"""Bulk reading of CSV files, mapping columns by each file's own header."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_contains,
    broadcast,
    coalesce,
    col,
    concat,
    get,
    lit,
    octet_length,
    size,
    struct,
    transform,
    when,
)

from lakedock.catalog import CATALOG_COLUMNS, CATALOG_PATTERN, DELIVERY_KEY, UNREADABLE
from lakedock.functions import headers, rules
from lakedock.sources import zones
from lakedock.sources.dialects import LOSSLESS_DIALECT, PUBLISHED_DIALECT, CsvDialect
from lakedock.sources.files import BLOCK_BYTES
from lakedock.sources.records import FIELDS_COLUMN, RecordScan, Result, ScanResult
from lakedock.sources.tables import string_schema

OTHER_COLUMNS = "other_columns"
_OTHER_COLUMNS_TYPE = "array<struct<position:int,name:string,value:string>>"
_RESERVED_COLUMNS = {
    *DELIVERY_KEY,
    OTHER_COLUMNS,
    "delivered_at",
    "flag",
    zones.VERSION,
    zones.PART,
}

# Broadcast threshold for a scan's header metadata. Above this size, a shuffle join is used.
_MAX_BROADCAST_BYTES = 32 * 2**20


@dataclass(frozen=True)
class Feed:
    """Feed configuration: which files to ingest and how to validate their rows.

    Attributes:
        columns: the columns to publish. A column that is missing or duplicated in a header is null.
        required: the subset of ``columns`` that must not be null. Each must appear exactly once in the header.
        pattern: glob for the file names to ingest, with ``*`` and ``?`` as wildcards.
        exact_header: reject a file unless its header matches ``columns`` exactly.
        spreadsheet: whether the files escape quotes by doubling and allow multiline quoted values. If so,
            rows are published in the same dialect, untrimmed.
        block_bytes: the block size for splitting large uncompressed files across tasks.
    """

    columns: tuple[str, ...] = CATALOG_COLUMNS
    required: tuple[str, ...] = ("image",)
    pattern: str = CATALOG_PATTERN
    exact_header: bool = False
    spreadsheet: bool = False
    block_bytes: int = BLOCK_BYTES

    def __post_init__(self) -> None:
        names = [name.lower() for name in self.columns]
        if not names or len(set(names)) < len(names):
            raise ValueError(f"A feed needs distinct column names, not {self.columns}")
        if reserved := set(names) & _RESERVED_COLUMNS:
            raise ValueError(
                f"The lake uses these column names itself: {sorted(reserved)}"
            )
        if unknown := [name for name in self.required if name.lower() not in names]:
            raise ValueError(f"Required columns that the feed doesn't have: {unknown}")

    @property
    def rule(self) -> Column:
        return rules.required(*self.required)

    @property
    def dialect(self) -> CsvDialect:
        """The CSV dialect used to publish the feed's rows."""
        return LOSSLESS_DIALECT if self.spreadsheet else PUBLISHED_DIALECT

    @property
    def published_schema(self) -> str:
        return string_schema([*self.columns, *DELIVERY_KEY])

    @property
    def raw_schema(self) -> str:
        fields = f"{string_schema(self.columns)}, {OTHER_COLUMNS} {_OTHER_COLUMNS_TYPE}"
        return f"{fields}, {string_schema(DELIVERY_KEY)}, delivered_at timestamp_ntz"

    def refusal(self) -> Column:
        """Return the rejection reason for a row from ``inspect_files``, or null if the file can be ingested."""
        accepted_statuses = (
            [headers.STANDARD]
            if self.exact_header
            else [headers.STANDARD, headers.NONSTANDARD]
        )
        # Wrap the header in a one-element array so it is parsed and classified once, however often it is referenced.
        header_names = array(headers.normalize_header_names(col("header")))
        statuses = transform(
            header_names,
            lambda names: headers.classify_header(names, self.columns, self.required),
        )
        header_errors = transform(
            statuses,
            lambda status: when(
                ~status.isin(accepted_statuses), concat(lit("header: "), status)
            ),
        )
        return coalesce(concat(lit(UNREADABLE), "read_error"), header_errors[0])


CATALOG_FEED = Feed()
SPREADSHEET_FEED = Feed(pattern="*.csv", exact_header=True, spreadsheet=True)


def scan_columns(
    files_df: DataFrame,
    columns: Sequence[str],
    feed: Feed,
    action: Callable[[DataFrame], Result],
) -> ScanResult[Result]:
    """Run an idempotent ``action``, such as an overwrite, on the records in ``files_df``; see ``RecordScan.run``.

    ``files_df`` is the output of ``inspect_files`` plus ``positions``, the indexes of ``columns`` in each file.
    Files with the same field count are read by position in a single scan, regardless of their headers. Each row's
    values are then selected using its file's positions, and the remaining fields are kept in ``other_columns``.
    """
    header_fields = transform(
        headers.parse_header_fields(col("header")),
        lambda name, index: struct(index.alias("position"), name.alias("name")),
    )
    extra_fields = F.filter(
        "spelled",
        lambda field: ~coalesce(
            array_contains("positions", field.position), lit(False)
        ),
    )
    layouts_df = files_df.withColumn("spelled", header_fields).withColumns(
        {"others": extra_fields, "width": size("spelled")}
    )
    estimated_bytes = (
        octet_length("path")
        + octet_length("header")
        + 32 * col("width")
        + 4 * len(columns)
    )
    size_observation = Observation()
    observed_df = layouts_df.observe(
        size_observation, coalesce(F.sum(estimated_bytes), lit(0)).alias("n_bytes")
    )
    scan = RecordScan(observed_df, feed.columns, feed.spreadsheet, feed.block_bytes)
    layouts_df = layouts_df.select(*DELIVERY_KEY, "positions", "others")
    if size_observation.get["n_bytes"] <= _MAX_BROADCAST_BYTES:
        layouts_df = broadcast(layouts_df)

    value_cols = [
        get(FIELDS_COLUMN, col("positions")[index]).alias(name)
        for index, name in enumerate(columns)
    ]
    extra_values = transform(
        "others",
        lambda field: field.withField("value", get(FIELDS_COLUMN, field.position)),
    )
    extra_values = (
        when(size("others") > 0, extra_values)
        .cast(_OTHER_COLUMNS_TYPE)
        .alias(OTHER_COLUMNS)
    )
    return scan.run(
        lambda df: action(
            df.join(layouts_df, list(DELIVERY_KEY)).select(
                *value_cols, extra_values, *DELIVERY_KEY
            )
        )
    )


def scan_feed_rows(
    files_df: DataFrame, feed: Feed, action: Callable[[DataFrame], Result]
) -> ScanResult[Result]:
    """Run ``scan_columns`` on the feed's columns, resolving their positions by name from each file's header."""
    positions = array(
        *(headers.column_position(col("names"), name) for name in feed.columns)
    )
    positions_df = files_df.withColumn(
        "names", headers.normalize_header_names(col("header"))
    ).withColumn("positions", positions)
    return scan_columns(positions_df, feed.columns, feed, action)
