"""Reports on ingestion text logs, provided as numbered lines. Large logs are scanned in blocks.

The block scan reads its input twice, so the parsed lines are materialized first.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bool_or,
    coalesce,
    col,
    count_if,
    length,
    lit,
    max_by,
    min_by,
    regexp_extract,
    replace,
    substr,
    substring,
    substring_index,
    when,
)

from lakedock.functions.text import null_if_empty
from lakedock.operators.running import (
    LastNonNull,
    line_block_id,
    with_running_aggregates,
)
from lakedock.session import Scratch, materialize, resolve_output_folder
from lakedock.sources.readers import read_parquet
from lakedock.sources.sinks import write_parquet
from lakedock.sources.tables import read_table, table_query

# Log entry format: "<time> - <LEVEL> - <message>". Year 0000 is excluded because it is not a valid year.
_LOG_ENTRY_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\d \d\d:\d\d:\d\d,\d{3} - ([A-Z]++) - "
_TIMESTAMP_LENGTH = len("2024-01-31 23:59:59,999")
_SEPARATOR_LENGTH = len(" - ")

_STARTING_PREFIX = "STARTING: "
_FAILURE_PREFIX = "FAILURE: "
_SUCCESS = "SUCCESS: "


def _parse_log_lines(lines: DataFrame) -> DataFrame:
    """Parse each line into ``logged_at``, ``level`` and ``message``, all null if the line is not a log entry."""
    line, level = col("line"), col("level")
    timestamp_str = replace(substring(line, 1, _TIMESTAMP_LENGTH), lit(","), lit("."))
    message = substr(
        line, length(level) + (_TIMESTAMP_LENGTH + 2 * _SEPARATOR_LENGTH + 1)
    )
    is_entry = col("logged_at").isNotNull()
    return (
        lines.withColumn(
            "level", null_if_empty(regexp_extract(line, _LOG_ENTRY_PATTERN, 1))
        )
        .withColumn(
            "logged_at",
            when(level.isNotNull(), timestamp_str.try_cast("timestamp_ntz")),
        )
        .select(
            "log_id",
            "line_no",
            "logged_at",
            when(is_entry, level).alias("level"),
            when(is_entry, message).alias("message"),
            line_block_id(col("line_no")).alias("block"),
        )
    )


def _message_after_prefix(prefix: str) -> Column:
    """Return the message with ``prefix`` removed, or null if it does not start with ``prefix``."""
    message = col("message")
    return when(message.startswith(prefix), substr(message, lit(len(prefix) + 1)))


def _first_word(text: Column) -> Column:
    return substring_index(text, " ", 1)


def log_entries(lines: DataFrame) -> DataFrame:
    """Return one row per log entry, with the file being processed and the number of trailing traceback lines."""
    parsed_lines = materialize(_parse_log_lines(lines), "log-lines")
    is_entry = col("logged_at").isNotNull()
    forward_fills = {
        "entry_no": LastNonNull(when(is_entry, col("line_no"))),
        "input_file": LastNonNull(_message_after_prefix(_STARTING_PREFIX)),
    }
    entries = (
        with_running_aggregates(
            parsed_lines, ["log_id"], ["line_no"], forward_fills, include_current=True
        )
        .filter(col("entry_no").isNotNull())
        .groupBy("log_id", col("entry_no").alias("line_no"))
        .agg(
            *(
                F.max(name).alias(name)
                for name in ("logged_at", "level", "message", "input_file")
            ),
            count_if(~is_entry).alias("n_trace_lines"),
        )
    )
    n_rows = null_if_empty(
        regexp_extract("message", rf"^{_SUCCESS}[^ ]*+ (\d{{1,18}}) rows\z", 1)
    )
    return entries.select(
        "log_id",
        "line_no",
        "logged_at",
        "level",
        "message",
        "input_file",
        _first_word(
            coalesce(
                _message_after_prefix(_SUCCESS), _message_after_prefix(_FAILURE_PREFIX)
            )
        ).alias("step"),
        n_rows.cast("bigint").alias("n_rows"),
        "n_trace_lines",
    )


@table_query
def log_to_audit(
    spark: SparkSession, tables: str, output: str | None = None
) -> DataFrame:
    """Write the log entries to Parquet with their timestamp, level, file, step and row count, and return them."""
    output = resolve_output_folder(spark, tables, output, "log-entries")
    with Scratch(spark):
        entries = log_entries(read_table(spark, tables, "log_lines"))
        write_parquet(entries, output)
    return read_parquet(spark, output, entries.schema)


def summarize_runs(lines: DataFrame) -> DataFrame:
    """Return one row per run. A run spans from a STARTING message to the next one or the end of the log."""
    message = col("message")
    failure_message = _message_after_prefix(_FAILURE_PREFIX)
    entries = materialize(
        _parse_log_lines(lines).filter(col("logged_at").isNotNull()), "log-entries"
    )
    start_line_no = LastNonNull(
        when(message.startswith(_STARTING_PREFIX), col("line_no"))
    )
    outcome = (
        when(bool_or(col("level").isin("ERROR", "CRITICAL")), "failed")
        .when(bool_or(message.startswith("ABORTING: ")), "skipped")
        .when(bool_or(message == f"{_SUCCESS}archive"), "completed")
        .otherwise("unfinished")
    )
    return (
        with_running_aggregates(
            entries,
            ["log_id"],
            ["line_no"],
            {"start_no": start_line_no},
            include_current=True,
        )
        .filter(col("start_no").isNotNull())
        .groupBy("log_id", "start_no")
        .agg(
            F.max(_message_after_prefix(_STARTING_PREFIX)).alias("input_file"),
            min_by("logged_at", "line_no").alias("started_at"),
            max_by("logged_at", "line_no").alias("ended_at"),
            outcome.alias("outcome"),
            min_by(
                _first_word(failure_message),
                when(failure_message.isNotNull(), col("line_no")),
            ).alias("failed_step"),
        )
        .withColumnRenamed("start_no", "line_no")
    )


@table_query
def log_run_outcomes(spark: SparkSession, tables: str) -> DataFrame:
    """Derive the outcome of each logged run. All runs log the same final message, including failed ones."""
    return summarize_runs(read_table(spark, tables, "log_lines"))
