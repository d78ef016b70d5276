"""Read records from many CSV files as arrays of fields, tolerating any file name, row width or corrupt file.

Spark's CSV source is used where possible. Other files are split into blocks, from which Python tasks extract
records for Spark to parse. This fallback covers files that Spark would skip or decompress incorrectly because of
their names, and spreadsheet exports, which it cannot split. Every file is read in full before a scan is planned
(small ones by ``inspect_files``, large ones in blocks), so its maximum line width is known and corrupt files are
excluded before anything is written.
"""

from __future__ import annotations

import re
from collections import defaultdict
from collections.abc import Callable, Sequence
from functools import reduce
from typing import Generic, NamedTuple, TypeVar
from urllib.parse import unquote

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    from_csv,
    last,
    lit,
    sequence,
    transform,
    when,
)
from pyspark.sql.types import StructType

from lakedock.catalog import DELIVERY_KEY, UNREADABLE
from lakedock.functions import csv_line
from lakedock.functions.text import column, is_blank, null_if_empty, strip_trailing_cr
from lakedock.session import limit_listing_parallelism, materialize
from lakedock.sources import record_tasks, storage
from lakedock.sources.files import (
    BLOCK_BYTES,
    decode_path,
    delivery_key_from_path,
    map_rows,
    extend_schema,
)
from lakedock.sources.readers import (
    DEFAULT_MAX_FIELDS,
    create_small_df,
    create_empty_df,
)
from lakedock.sources.tables import string_schema

Result = TypeVar("Result")

FIELDS_COLUMN = "_fields"

# Extensions that make Hadoop or Spark pick a decompressor, and the codecs for which it reads the standard format.
_CODEC_EXTENSIONS = (
    ".bz2",
    ".deflate",
    ".gz",
    ".gzip",
    ".lz4",
    ".lzo",
    ".snappy",
    ".zst",
    ".zstd",
)
_EXTENSIONS_BY_CODEC = {"gzip": (".gz",), "bz2": (".bz2",)}

_BYTES_PER_TASK = 128 * 2**20

# Retry limit. If Spark fails this often on files that the tasks' own clients can read, the cluster is at fault.
_MAX_REPEATS = 32


def is_visible_to_spark(file_name: str) -> bool:
    """Return whether Spark can read this file name. It skips hidden files and cannot open names with a colon."""
    return not re.search(r"^[._]|:|\._COPYING_\Z", file_name)


def extension_matches_codec(file_name: str, codec: str | None) -> bool:
    """Return whether Spark, which infers the codec from the extension, would use the file's actual ``codec``."""
    if codec is None:
        return not file_name.lower().endswith(_CODEC_EXTENSIONS)
    return file_name.endswith(_EXTENSIONS_BY_CODEC.get(codec, ()))


class _ScanFile(NamedTuple):
    source: str
    file_name: str
    path: str
    n_bytes: int
    codec: str | None
    most_commas: int | None
    width: int

    def suits_spark(self) -> bool:
        return (
            is_visible_to_spark(self.file_name)
            and ":" not in self.source
            and extension_matches_codec(self.file_name, self.codec)
        )

    def room(self) -> int:
        """Return the parser's ``maxColumns``, doubled as needed so files share scans and only wide ones get more."""
        return (
            DEFAULT_MAX_FIELDS
            << ((self.most_commas + 2) // DEFAULT_MAX_FIELDS).bit_length()
        )


class ScanResult(NamedTuple, Generic[Result]):
    """The result of processing the readable files, plus the ``damaged`` deliveries with their error ``detail``."""

    result: Result
    damaged: DataFrame
    n_damaged: int


class RecordScan:
    """Reads the records of the files in ``files_df``, the output of ``inspect_files`` plus each header's ``width``.

    ``files_df`` must be small enough to collect to the driver. ``names`` are the expected header columns.
    ``spreadsheet`` files escape quotes by doubling them and may contain line breaks in quoted fields.
    """

    def __init__(
        self,
        files_df: DataFrame,
        names: Sequence[str] = (),
        spreadsheet: bool = False,
        block_bytes: int = BLOCK_BYTES,
    ) -> None:
        self._spark = files_df.sparkSession
        self._names = names
        self._spreadsheet = spreadsheet
        self._block_bytes = block_bytes
        self._files = {
            row[:2]: _ScanFile(*row)
            for row in files_df.select(*_ScanFile._fields).collect()
        }
        self._damaged: dict[tuple[str, str], str] = {}
        self._surveyed = self._survey(
            [file for file in self._files.values() if self._needs_survey(file)]
        )

    def run(self, action: Callable[[DataFrame], Result]) -> ScanResult[Result]:
        """Run ``action`` on the non-header records: the delivery key and ``FIELDS_COLUMN``, with empty fields as null.

        If a file still fails, e.g. on a checksum that only Hadoop verifies, ``action`` is retried without it, so
        it must overwrite the output of earlier attempts. The final attempt receives no rows from corrupt files.
        """
        for attempt in range(_MAX_REPEATS + 1):
            try:
                result = action(self._records())
                break
            except (Py4JJavaError, PySparkException) as error:
                if attempt == _MAX_REPEATS or not self._leave_out_culprits(str(error)):
                    raise
        failures = [
            (*delivery_key, UNREADABLE + reason)
            for delivery_key, reason in self._damaged.items()
        ]
        corrupt_df = create_small_df(
            self._spark, failures, string_schema([*DELIVERY_KEY, "detail"])
        )
        return ScanResult(result, corrupt_df, len(failures))

    def _is_split(self, file: _ScanFile) -> bool:
        return file.codec is None and file.n_bytes > self._block_bytes

    def _needs_survey(self, file: _ScanFile) -> bool:
        return file.most_commas is None or self._is_split(file)

    def _leave_out(self, delivery_key: tuple[str, str], reason: str) -> None:
        if self._files.pop(delivery_key, None):
            self._damaged[delivery_key] = reason

    def _leave_out_culprits(self, message: str) -> bool:
        """Exclude the files a failed job could not read, in one pass where possible. Return whether any were found."""
        match = re.search(
            rf"{record_tasks.READ_FAILURE_MESSAGE} \S*/([^/\s]+)/([^/\s]+)\. +(.*)",
            message,
        )
        if not match and "PATH_NOT_FOUND" not in message:
            return False
        n_files_before = len(self._files)
        self._survey(list(self._files.values()))
        if match:
            reasons = [
                match[3],
                *re.findall(r"(?m)^Caused by: (?!org\.apache\.spark\.)(.*)", message),
            ]
            self._leave_out((unquote(match[1]), unquote(match[2])), reasons[-1])
        return len(self._files) < n_files_before

    def _blocks(self, files: list[_ScanFile]) -> DataFrame:
        """Return one row per block with its ``start`` and ``end`` offsets. ``end`` is null for a file's last block."""
        rows = [
            (*file[:3], file.n_bytes if self._is_split(file) else 1) for file in files
        ]
        files_df = create_small_df(
            self._spark,
            rows,
            "source string, file_name string, path string, n_bytes bigint",
        )
        starts = sequence(lit(0), col("n_bytes") - 1, lit(self._block_bytes))
        end = col("start") + self._block_bytes
        extra_cols = {
            "end": when(end < col("n_bytes"), end),
            "spreadsheet": lit(self._spreadsheet),
        }
        return (
            files_df.withColumn("start", explode(starts))
            .withColumns(extra_cols)
            .drop("n_bytes")
        )

    def _dealt(self, blocks_df: DataFrame, files: list[_ScanFile]) -> DataFrame:
        n_partitions = sum(file.n_bytes for file in files) // _BYTES_PER_TASK
        return blocks_df.repartition(
            max(n_partitions, self._spark.sparkContext.defaultParallelism),
            "path",
            "start",
        )

    def _survey(self, files: list[_ScanFile]) -> DataFrame | None:
        """Profile ``files`` by block, record their line widths, exclude unreadable ones and return the blocks."""
        if not files:
            return None
        blocks_df = self._blocks(files)
        schema = extend_schema(
            blocks_df,
            "most_commas bigint, has_line_end boolean, ends_inside array<boolean>, read_error string",
        )
        blocks_df = materialize(
            map_rows(self._dealt(blocks_df, files), record_tasks.survey_block, schema),
            "survey",
        )
        # Upper bound: a line can span the end of one block, blocks with no line ending, and the start of another.
        max_commas = 2 * F.max("most_commas") + F.sum(
            when(col("has_line_end"), 0).otherwise(col("most_commas"))
        )
        for *key, n_commas, error in (
            blocks_df.groupBy(*DELIVERY_KEY)
            .agg(max_commas, F.min("read_error"))
            .collect()
        ):
            if error is None:
                self._files[tuple(key)] = self._files[tuple(key)]._replace(
                    most_commas=n_commas
                )
            else:
                self._leave_out(tuple(key), error)
        return blocks_df

    def _records(self) -> DataFrame:
        if not self._files:
            return create_empty_df(
                self._spark,
                f"{string_schema(DELIVERY_KEY)}, {FIELDS_COLUMN} array<string>",
            )
        if self._spreadsheet:
            return self._export_records(list(self._files.values()))
        groups = defaultdict(list)
        for file in self._files.values():
            groups[
                self._scanned_lines if file.suits_spark() else self._fetched_lines,
                file.width,
                file.room(),
            ] += [file]
        return reduce(
            DataFrame.unionByName,
            (
                read(files, width, max_fields)
                for (read, width, max_fields), files in groups.items()
            ),
        )

    def _field_names(self, width: int) -> Sequence[str]:
        """Return column names for a scan. Only positions matter, but Spark warns for each mismatched header."""
        return (
            self._names
            if width == len(self._names)
            else [f"_{position}" for position in range(width)]
        )

    def _scanned_lines(
        self, files: list[_ScanFile], width: int, max_fields: int
    ) -> DataFrame:
        names = self._field_names(width)
        # With one declared column left unselected, the parser pads and truncates rows itself instead of
        # raising and catching an exception for each row of a different width.
        reader = self._spark.read.schema(string_schema([*names, "_surplus"]))
        with limit_listing_parallelism(self._spark):
            csv_df = reader.csv(
                [storage.escape_glob(file.path) for file in files],
                header=True,
                maxColumns=max_fields,
            )
        fields = array(*map(column, names)).alias(FIELDS_COLUMN)
        return csv_df.select(
            *delivery_key_from_path(decode_path(col("_metadata.file_path"))), fields
        )

    def _fetched(self, blocks_df: DataFrame, files: list[_ScanFile]) -> DataFrame:
        """Read the blocks and return each non-blank ``record`` as a string."""
        schema = StructType.fromDDL(
            f"{string_schema(DELIVERY_KEY)}, records array<string>"
        )
        batches_df = map_rows(
            self._dealt(blocks_df, files),
            record_tasks.read_records,
            schema,
            rows_per_batch=16,
        )
        return batches_df.select(
            *DELIVERY_KEY, explode("records").alias("record")
        ).filter(~is_blank(col("record")))

    def _fetched_lines(
        self, files: list[_ScanFile], width: int, max_fields: int
    ) -> DataFrame:
        line = col("record")
        names = [f"_{position}" for position in range(width)]
        parsed = from_csv(line, string_schema(names), {"maxColumns": str(max_fields)})
        # from_csv treats U+FFFF as a line terminator, but otherwise parses the same way as the CSV source.
        fields = when(
            line.contains(chr(0xFFFF)),
            transform(csv_line.parse_fields(line), null_if_empty),
        )
        fields = fields.otherwise(array(*(col("parsed")[name] for name in names)))
        lines_df = self._fetched(self._blocks(files), files)
        return lines_df.withColumn("parsed", parsed).select(
            *DELIVERY_KEY, fields.alias(FIELDS_COLUMN)
        )

    def _export_records(self, files: list[_ScanFile]) -> DataFrame:
        blocks_df = self._blocks(files)
        if self._surveyed is None:
            blocks_df = blocks_df.withColumn("starts_inside", lit(False))
        else:
            quote_states_df = _compute_quote_states(self._surveyed)
            blocks_df = blocks_df.join(
                quote_states_df, ["path", "start"], "left"
            ).fillna({"starts_inside": False})
        records_df = self._fetched(blocks_df, files).withColumn(
            "record", strip_trailing_cr(col("record"))
        )
        return records_df.select(
            *DELIVERY_KEY,
            csv_line.parse_export_fields(col("record")).alias(FIELDS_COLUMN),
        )


def _compute_quote_states(blocks_df: DataFrame) -> DataFrame:
    """Compute whether each profiled block ``starts_inside`` quotes, as a running parity over its file's blocks.

    A block preserves the state, toggles it, or ends in a fixed state however it starts, which resets the parity.
    """
    preceding = (
        Window.partitionBy("path")
        .orderBy("start")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    from_outside, from_inside = (
        col("ends_inside")[state].cast("int") for state in (0, 1)
    )
    n_flips = count(when(from_outside > from_inside, True)).over(preceding)
    last_reset = last(
        when(from_outside == from_inside, from_outside + col("n_flips")), True
    ).over(preceding)
    starts_inside = (coalesce(last_reset, lit(0)) + col("n_flips")) % 2 == 1
    return blocks_df.withColumn("n_flips", n_flips).select(
        "path", "start", starts_inside.alias("starts_inside")
    )
