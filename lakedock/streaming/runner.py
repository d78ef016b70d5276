"""Helpers for reading file streams and running streaming queries."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from lakedock.session import Scratch, limit_listing_parallelism
from lakedock.sources import storage
from lakedock.sources.merged_table import MergedTable
from lakedock.sources.tables import SCHEMAS


def read_table_stream(
    spark: SparkSession,
    folder: str,
    table: str,
    max_files_per_batch: int | None = None,
    *,
    move_to: str | None = None,
    max_age_days: int = 36_500,
) -> DataFrame:
    """Stream the Parquet files that land in ``folder``, using the schema of the lake's ``table``.

    By default, files of any age are read and left in place. Two options bound the cost of a long-running stream:
    ``move_to`` archives processed files to that directory so they are no longer listed, and ``max_age_days`` makes
    Spark stop tracking files that much older than the newest one. Newly arrived files that old are also skipped.
    """
    reader = spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", f"{max_age_days}d"
    )
    if max_files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", max_files_per_batch)
    if move_to is not None:
        reader = reader.options(cleanSource="archive", sourceArchiveDir=move_to)
    return reader.parquet(storage.escape_glob(folder))


def start(
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Pass each micro-batch and its ID to ``process_batch``, which must be idempotent as restarts can replay a batch.

    ``every`` is the trigger interval, such as ``"1 minute"``. Without it, the query stops once it has caught up.
    Intermediate tables are removed at the end of each batch.
    """

    def process_batch_with_cleanup(batch_df: DataFrame, batch_id: int) -> None:
        with Scratch(batch_df.sparkSession):
            process_batch(batch_df, batch_id)

    trigger = {"availableNow": True} if every is None else {"processingTime": every}
    writer = (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", checkpoint)
        .trigger(**trigger)
        .foreachBatch(process_batch_with_cleanup)
    )
    return writer.start()


def start_merge_stream(
    rows: DataFrame,
    table: MergedTable,
    checkpoint: str,
    every: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Merge each micro-batch into ``table``, whose merge function must be idempotent."""
    return start(
        rows, lambda batch_df, _: table.merge(batch_df), checkpoint, every, output_mode
    )


def await_termination(spark: SparkSession, query: StreamingQuery) -> None:
    """Block until ``query`` terminates, raising if it failed. Meanwhile, file listing uses one task per core."""
    with limit_listing_parallelism(spark):
        query.awaitTermination()
