"""Track the state of each attempt by streaming the audit table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_compact,
    array_contains,
    array_distinct,
    bool_or,
    col,
    collect_set,
    flatten,
    lit,
    make_dt_interval,
    size,
    sort_array,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from lakedock.catalog import ATTEMPT_KEY, FAILED, OK, SKIPPED
from lakedock.sources.merged_table import MergedTable
from lakedock.streaming.runner import start_merge_stream

_SCHEMA = (
    "run_id string, source string, file_name string, started_at timestamp_ntz, last_event_at timestamp_ntz, "
    "failed boolean, skipped boolean, stages_ok array<string>"
)


def _merge_states(states: DataFrame) -> DataFrame:
    # The set only holds combinations of a few stage names, so it stays small however many events an attempt has.
    stages_ok = sort_array(array_distinct(flatten(collect_set("stages_ok"))))
    return states.groupBy(*ATTEMPT_KEY).agg(
        F.min("started_at").alias("started_at"),
        F.max("last_event_at").alias("last_event_at"),
        bool_or("failed").alias("failed"),
        bool_or("skipped").alias("skipped"),
        stages_ok.alias("stages_ok"),
    )


def attempts_table(folder: str) -> MergedTable:
    """Return the table of aggregated state per attempt."""
    return MergedTable(folder, _SCHEMA, _merge_states)


def start_run_monitor(
    events: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Merge incoming audit events into ``attempts_table(folder)``. Events may arrive out of order."""
    status = col("status")
    states = events.select(
        *ATTEMPT_KEY,
        col("logged_at").alias("started_at"),
        col("logged_at").alias("last_event_at"),
        (status == FAILED).alias("failed"),
        (status == SKIPPED).alias("skipped"),
        array_compact(array(when(status == OK, col("stage")))).alias("stages_ok"),
    )
    return start_merge_stream(states, attempts_table(folder), checkpoint, every)


def read_attempt_states(
    spark: SparkSession, folder: str, timeout_minutes: int = 60
) -> DataFrame:
    """Return each attempt's ``state``. An unfinished attempt is ``stalled`` after ``timeout_minutes`` of inactivity.

    Inactivity is measured against the latest event of any attempt, so it is computed on read rather than stored.
    """
    attempts = attempts_table(folder).read(spark)
    max_event_time = attempts.agg(F.max("last_event_at")).scalar()
    stall_deadline = col("last_event_at") + make_dt_interval(mins=lit(timeout_minutes))
    state = (
        when(array_contains("stages_ok", "archive"), "completed")
        .when(col("failed"), FAILED)
        .when(col("skipped"), SKIPPED)
        .when(stall_deadline < max_event_time, "stalled")
        .otherwise("running")
    )
    return attempts.select(
        *ATTEMPT_KEY,
        "started_at",
        "last_event_at",
        state.alias("state"),
        size("stages_ok").alias("n_stages_ok"),
    )
