"""Reports on the audit table. Events may be duplicated, late or missing."""

from __future__ import annotations

from itertools import pairwise

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_or,
    col,
    count,
    count_if,
    least,
    posexplode,
    struct,
    when,
)

from lakedock.catalog import (
    ATTEMPT_KEY,
    DELIVERY_KEY,
    FAILED,
    INVALID,
    OK,
    SKIPPED,
    STAGES,
    VALID,
)
from lakedock.functions.times import seconds_between
from lakedock.operators.running import RunningSum, with_running_aggregates
from lakedock.operators.skew import SKEW_THRESHOLD_ROWS, SkewedKeys
from lakedock.session import materialize
from lakedock.sources.tables import read_table, table_query


def has_status(status: str) -> Column:
    return col("status") == status


def passed(stage: str) -> Column:
    """Return a condition matching events that record the successful completion of ``stage``."""
    return (col("stage") == stage) & has_status(OK)


def _first_event_time(condition: Column) -> Column:
    return F.min(when(condition, col("logged_at")))


@table_query
def audit_count_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find attempts whose latest audited valid and invalid counts are null or do not sum to the raw count."""
    stages = ("raw", VALID, INVALID)
    latest_counts = (
        F.max(when(passed(stage), struct("logged_at", "n_rows"))).alias(stage)
        for stage in stages
    )
    return (
        read_table(spark, tables, "run_events")
        .filter(has_status(OK) & col("stage").isin(*stages))
        .groupBy(*ATTEMPT_KEY)
        .agg(*latest_counts)
        .filter(least(*(col(stage).isNotNull() for stage in stages)))
        .select(
            *ATTEMPT_KEY, *(col(stage).n_rows.alias(f"n_{stage}") for stage in stages)
        )
        .withColumn("difference", col("n_raw") - col("n_valid") - col("n_invalid"))
        .filter(~col("difference").eqNullSafe(0))
    )


@table_query
def retry_history(spark: SparkSession, tables: str) -> DataFrame:
    """Return each file's attempt counts, last failed stage and archive time, if any."""
    attempts = (
        read_table(spark, tables, "run_events")
        .groupBy(*ATTEMPT_KEY)
        .agg(
            F.max(when(has_status(FAILED), struct("logged_at", "stage"))).alias(
                "failure"
            ),
            bool_or(has_status(SKIPPED)).alias("skipped"),
            F.min("logged_at").alias("first_logged_at"),
            _first_event_time(passed("archive")).alias("archived_at"),
        )
    )
    return attempts.groupBy(*DELIVERY_KEY).agg(
        count("*").alias("n_attempts"),
        count("failure").alias("n_failed"),
        count_if("skipped").alias("n_skipped"),
        F.min("first_logged_at").alias("first_logged_at"),
        F.min("archived_at").alias("archived_at"),
        F.max("failure").stage.alias("last_failed_stage"),
    )


@table_query
def overlapping_runs(
    spark: SparkSession, tables: str, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Find concurrent runs on the same source, which no lock prevents, and count each run's overlaps.

    A run's overlap count is the number of runs started by its end, minus those that ended before its start,
    minus itself. Both counts come from one sweep-line pass over all starts and ends, avoiding a self-join.
    """
    events = read_table(spark, tables, "run_events")
    runs = events.groupBy("source", "run_id").agg(
        array(F.min("logged_at"), F.max("logged_at")).alias("bounds")
    )
    # Starts sort before ends at the same timestamp, so runs that only share an endpoint count as overlapping.
    endpoints = runs.select(
        "source", "run_id", posexplode("bounds").alias("is_end", "at")
    )
    is_end = col("is_end")
    order_by = ["at", "is_end", "run_id"]
    running_counts = with_running_aggregates(
        SkewedKeys(events, ["source"], crowded_rows).with_block(endpoints, order_by),
        ["source"],
        order_by,
        {"n_started": RunningSum(1 - is_end), "n_ended": RunningSum(is_end)},
    )
    n_overlaps = (
        F.sum(when(is_end == 1, col("n_started")).otherwise(-col("n_ended"))) - 1
    )
    return (
        running_counts.groupBy("source", "run_id")
        .agg(
            F.min("at").alias("started_at"),
            F.max("at").alias("ended_at"),
            n_overlaps.alias("n_overlaps"),
        )
        .filter(col("n_overlaps") > 0)
    )


def _compute_stage_durations(events: DataFrame) -> DataFrame:
    """Compute the duration in ``seconds`` of each ``stage`` per attempt, measured from the previous stage's end."""
    end_times = (
        events.filter(has_status(OK))
        .groupBy(*ATTEMPT_KEY)
        .agg(*(_first_event_time(passed(s)).alias(s) for s in STAGES))
    )
    durations = end_times.select(
        "source",
        *(
            seconds_between(col(prev_stage), col(stage)).alias(stage)
            for prev_stage, stage in pairwise(STAGES)
        ),
    )
    return durations.unpivot("source", list(STAGES[1:]), "stage", "seconds").filter(
        col("seconds") >= 0
    )


@table_query
def stage_durations(
    spark: SparkSession, tables: str, crowded_rows: int = SKEW_THRESHOLD_ROWS
) -> DataFrame:
    """Compute the exact median, 95th percentile and maximum duration per source and stage.

    Percentiles are derived from a cumulative histogram of the distinct durations, so no single task has
    to sort or hold all the rows of a high-volume source.
    """
    group_keys = ["source", "stage"]
    seconds = col("seconds")
    durations = _compute_stage_durations(read_table(spark, tables, "run_events"))
    histogram = materialize(
        durations.groupBy(*group_keys, seconds).count(), "durations"
    )
    totals = histogram.groupBy(*group_keys).agg(F.sum("count").alias("n_attempts"))
    skewed_keys = SkewedKeys(histogram, group_keys, crowded_rows)
    cumulative_counts = with_running_aggregates(
        skewed_keys.with_block(histogram, ["seconds"]),
        group_keys,
        ["seconds"],
        {"position": RunningSum(col("count"))},
        include_current=True,
    )

    def percentile(percent: int) -> Column:
        return F.min(
            when(col("position") * 100 >= col("n_attempts") * percent, seconds)
        ).cast("double")

    return (
        skewed_keys.join(cumulative_counts, totals)
        .groupBy(*group_keys, "n_attempts")
        .agg(
            percentile(50).alias("median_seconds"),
            percentile(95).alias("p95_seconds"),
            percentile(100).alias("max_seconds"),
        )
    )


@table_query
def archive_audit_check(spark: SparkSession, tables: str) -> DataFrame:
    """Find audited files whose archived status differs between the audit table and the archive.

    Only the archive prevents a file from being reingested, regardless of what the audit table records.
    """
    audited_files = (
        read_table(spark, tables, "run_events")
        .groupBy(*DELIVERY_KEY)
        .agg(_first_event_time(passed("archive")).alias("logged_at"))
    )
    not_in_archive = col("archived_at").isNull()
    problem = when(not_in_archive, "not_in_archive").otherwise("not_in_audit")
    return (
        audited_files.join(
            read_table(spark, tables, "archived_files"), list(DELIVERY_KEY), "left"
        )
        .filter(col("logged_at").isNull() != not_in_archive)
        .select(*DELIVERY_KEY, problem.alias("problem"), "logged_at", "archived_at")
    )
