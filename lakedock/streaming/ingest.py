"""Streaming ingestion of CSV files from the per-source ingress directories."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.streaming import StreamingQuery

from lakedock.catalog import DELIVERY_KEY, UNREADABLE
from lakedock.operators.batches import BatchLimits
from lakedock.plans.batch import ingest_listed_files
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import Manifest
from lakedock.plans.small_files import compact_lake
from lakedock.session import materialize
from lakedock.sources import storage
from lakedock.sources.feeds import Feed
from lakedock.sources.files import VERSION, list_files
from lakedock.sources.merged_table import MergedTable
from lakedock.streaming.runner import start

STREAMED_FEED = Feed(exact_header=True)

_FILE_VERSION_KEY = [*DELIVERY_KEY, *VERSION]


def _unprocessed_files_table(checkpoint: str) -> MergedTable:
    """Return the table of skipped or rejected files still in ingress, used to report each file only once."""
    schema = "source string, file_name string, n_bytes bigint, modified_at timestamp_ntz, detail string"
    return MergedTable(
        storage.join(checkpoint, "left-behind"), schema, lambda files: files, grace=1
    )


def start_ingest(
    spark: SparkSession,
    lake: Lake,
    checkpoint: str,
    feed: Feed = STREAMED_FEED,
    *,
    every: str | None = None,
    max_bytes_per_batch: int = BatchLimits.n_bytes,
    max_files_per_batch: int = BatchLimits.n_files,
    compact_every: int | None = None,
) -> StreamingQuery:
    """Publish each incoming file exactly once, move it to the archive, and audit both steps.

    Each trigger lists ingress with a Spark job and ingests the files like a batch run, using the feed's declared
    columns. The lake's manifest and the archive track progress, so the cost of a trigger depends on the pending
    files rather than the full history, and replays and restarts add no duplicate rows. Unlike Spark's
    file source, the listing includes zero-byte files, and files and directories with any name.

    A skipped, rejected or corrupt file is reported once, and again only if it changes. Unreadable files are
    also retried when the stream restarts, since the failure may have been a storage error.
    Files must arrive atomically, for example by being renamed into place.

    While running, the stream is the lake's only writer, so it can safely call ``compact_lake``. It does so whenever
    the lake's batch count reaches another multiple of ``compact_every``.
    """
    Manifest(spark, lake).claim_zones()
    limits = BatchLimits(max_bytes_per_batch, max_files_per_batch)
    unprocessed_table, is_first_batch = _unprocessed_files_table(checkpoint), True

    def get_compaction_cycle(session: SparkSession) -> int:
        return (
            Manifest(session, lake).last_batch() // compact_every
            if compact_every
            else 0
        )

    def ingest_pending_files(trigger_df: DataFrame, batch_id: int) -> None:
        nonlocal is_first_batch
        session = trigger_df.sparkSession
        listed_files = materialize(
            list_files(session, lake.ingress, feed.pattern), "ingress"
        )
        known_files = unprocessed_table.read(
            session,
            among=~col("detail").startswith(UNREADABLE) if is_first_batch else None,
        )
        new_files = listed_files.join(known_files, _FILE_VERSION_KEY, "left_anti")
        if is_first_batch or not new_files.isEmpty():
            previous_cycle = get_compaction_cycle(session)
            _, unprocessed_files = ingest_listed_files(new_files, lake, feed, limits)
            unprocessed_table.replace(
                unprocessed_files.unionByName(
                    known_files.join(listed_files, _FILE_VERSION_KEY, "left_semi")
                )
            )
            if get_compaction_cycle(session) > previous_cycle:
                compact_lake(session, lake, feed)
        is_first_batch = False

    trigger_stream = (
        spark.readStream.format("rate-micro-batch")
        .options(rowsPerBatch=1, numPartitions=1)
        .load()
    )
    return start(trigger_stream, ingest_pending_files, checkpoint, every)
