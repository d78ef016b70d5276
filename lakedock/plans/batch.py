"""Batch ingestion of all pending files from all sources in a single run.

Ingress and the archive have one folder per source. A run ingests the files that match the feed's pattern, are not
archived, have a valid header and are fully readable, and leaves all others in place. Files are processed in name
order, in size-limited batches that complete one at a time:

1. Write the batch's rows as the lake's next version, which is not yet visible to readers.
2. Commit the batch to the manifest. Its rows become visible and replace any existing rows for those file names.
3. Move the files to the archive.

An interrupted run is safe to retry. Completed batches are untouched, and files that are committed but still in
ingress are only archived. Run only one write job per lake at a time.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat,
    count,
    count_if,
    lit,
    struct,
    when,
)

from lakedock.catalog import DELIVERY_KEY, FAILED, OK, SKIPPED
from lakedock.operators.batches import BatchLimits, iter_batches
from lakedock.plans.deliveries import (
    validate_files,
    classify_files,
    publish_files,
    report_failures,
)
from lakedock.plans.lake import Lake
from lakedock.plans.manifest import Transaction, Manifest, DeliverySelection
from lakedock.plans.run import Run, log
from lakedock.session import Scratch, materialize_with_metrics
from lakedock.sources import storage
from lakedock.sources.feeds import CATALOG_FEED, Feed
from lakedock.sources.file_tasks import FILE_CHANGED_ERROR
from lakedock.sources.files import (
    VERSION,
    find_changed_files,
    list_file_names,
    move_files,
    is_same_file_system,
)
from lakedock.sources.readers import create_small_df

MANIFEST_COLUMNS = (*DELIVERY_KEY, "n_bytes", "n_rows", "n_valid", "n_invalid")

_DELIVERY_COLUMNS = list(DELIVERY_KEY)
_UNPROCESSED_COLUMNS = (*DELIVERY_KEY, *VERSION, "detail")


@dataclass(frozen=True)
class IngestResult:
    """Summary of a completed ingestion run. ``run_id`` identifies its rows in the audit table."""

    run_id: str
    n_ingested: int
    n_skipped: int
    n_refused: int


def preview_launch(
    spark: SparkSession, lake: Lake, feed: Feed = CATALOG_FEED
) -> DataFrame:
    """Dry run: return the pending files that match the feed's pattern, with the status ingestion would assign.

    ``status`` is ``ok`` for the backlog, ``skipped`` for archived names and ``failed`` with a ``detail`` for others.
    """
    files = classify_files(
        list_file_names(spark, lake.ingress, feed.pattern), feed, lake.archive
    )
    return files.select(*DELIVERY_KEY, *VERSION, "status", "detail")


def ingest_batch(
    spark: SparkSession,
    lake: Lake,
    feed: Feed = CATALOG_FEED,
    *,
    bytes_per_batch: int = BatchLimits.n_bytes,
    files_per_batch: int = BatchLimits.n_files,
) -> IngestResult:
    """Ingest all pending files. Rejected, corrupt or concurrently modified files are reported without failing the run.

    Any other failure is raised. Each batch stays within the byte and file limits, unless it is a single file.
    """
    with Scratch(spark):
        pending_files = list_file_names(spark, lake.ingress, feed.pattern)
        result, _ = ingest_listed_files(
            pending_files, lake, feed, BatchLimits(bytes_per_batch, files_per_batch)
        )
    return result


def ingest_listed_files(
    pending_files: DataFrame, lake: Lake, feed: Feed, limits: BatchLimits
) -> tuple[IngestResult, DataFrame]:
    """Ingest the listed files. Return the result and the unprocessed files, with the reason in ``detail``."""
    with Run(storage.join(lake.ingress, "*", feed.pattern), lake.audit) as run:
        return _BatchIngestor(pending_files.sparkSession, run, lake, feed).launch(
            pending_files, limits
        )


def _new_file_metrics(is_new: Column) -> dict[str, Column]:
    return {
        "n_new": count_if(is_new),
        "new_bytes": coalesce(F.sum(when(is_new, col("n_bytes"))), lit(0)),
    }


class _BatchIngestor:
    def __init__(self, spark: SparkSession, run: Run, lake: Lake, feed: Feed) -> None:
        self._spark = spark
        self._run = run
        self._lake = lake
        self._feed = feed
        self._left: list[DataFrame] = []
        self._n_failed = 0
        self._n_stuck, self._example_stuck = 0, None

    def launch(
        self, pending_files: DataFrame, limits: BatchLimits
    ) -> tuple[IngestResult, DataFrame]:
        with self._run.stage("guard"):
            manifest = Manifest(self._spark, self._lake)
            manifest.claim_zones()
            files, metrics = self._admit(pending_files, manifest)
        self._left.append(
            files.filter(col("status") != OK).select(*_UNPROCESSED_COLUMNS)
        )

        if metrics["n_published"]:
            self._archive(files.filter("is_published"))
        if metrics["n_new"]:
            new_files = files.filter((col("status") == OK) & ~col("is_published")).drop(
                "status", "detail"
            )
            batches = iter_batches(
                new_files, metrics["n_new"], metrics["new_bytes"], limits
            )
            for batch_id, batch in enumerate(batches, manifest.last_batch() + 1):
                with Scratch(self._spark):
                    self._archive(
                        self._publish(
                            batch,
                            batch_id,
                            may_replace=metrics["n_known"] > metrics["n_published"],
                        )
                    )

        with self._run.stage("archive"):
            if self._n_stuck:
                raise OSError(
                    f"{self._n_stuck} files could not be archived, such as {self._example_stuck}"
                )
        log.info("SUCCESS: archive" if metrics[OK] else "ABORTING: no file to ingest")
        result = IngestResult(
            self._run.run_id,
            metrics[OK] - self._n_failed,
            metrics[SKIPPED],
            metrics[FAILED] + self._n_failed,
        )
        return result, reduce(DataFrame.union, self._left)

    def _admit(
        self, pending_files: DataFrame, manifest: Manifest
    ) -> tuple[DataFrame, dict]:
        """Validate the files and set ``is_published`` for those whose exact version is already in the manifest."""
        is_accepted = needs_lookup = col("status") == OK
        # A copy-based move that is interrupted after the copy leaves the file in both the archive and ingress.
        if not is_same_file_system(self._spark, self._lake.ingress, self._lake.archive):
            needs_lookup |= col("status") == SKIPPED
        lookup_name = when(needs_lookup, col("file_name"))
        extra_metrics = {
            "first": F.min(lookup_name),
            "last": F.max(lookup_name),
            **_new_file_metrics(is_accepted),
        }
        files, metrics = validate_files(
            self._run, pending_files, self._feed, self._lake.archive, **extra_metrics
        )
        if not manifest.version or metrics["first"] is None:
            return files.withColumn("is_published", lit(False)), metrics | {
                "n_known": 0,
                "n_published": 0,
            }

        version = struct(*VERSION)
        is_published = col("is_published")
        known_versions = manifest.deliveries(
            (metrics["first"], metrics["last"])
        ).select(*DELIVERY_KEY, version.alias("known"))
        files, lookup_metrics = materialize_with_metrics(
            files.join(known_versions, _DELIVERY_COLUMNS, "left").withColumn(
                "is_published", needs_lookup & version.eqNullSafe(col("known"))
            ),
            "known",
            n_known=count(when(needs_lookup, col("known"))),
            n_published=count_if(is_published),
            **_new_file_metrics(is_accepted & ~is_published),
        )
        return files, metrics | lookup_metrics

    def _publish(self, files: DataFrame, batch_id: int, may_replace: bool) -> DataFrame:
        """Write and commit one batch, and return the files that were published."""
        while True:
            replaced = (
                DeliverySelection(files.select(*DELIVERY_KEY)) if may_replace else None
            )
            transaction = Transaction(Manifest(self._spark, self._lake), replaced)
            published_files, corrupt_files, n_corrupt = publish_files(
                self._run, transaction, files, self._lake, self._feed
            )
            if n_corrupt:
                files = self._without(files, corrupt_files, n_corrupt)
            with self._run.stage("archive", published_files):
                if changed_files := find_changed_files(
                    published_files.select(*DELIVERY_KEY, "path", *VERSION)
                ).collect():
                    failures = [
                        (file.source, file.file_name, FILE_CHANGED_ERROR)
                        for file in changed_files
                    ]
                    failures_df = create_small_df(
                        self._spark,
                        failures,
                        "source string, file_name string, detail string",
                    )
                    report_failures(self._run, "archive", failures_df)
                    files = self._without(files, failures_df, len(changed_files))
                # Committing a replacement for a corrupt file would drop its existing records, so retry without it.
                elif not (n_corrupt and may_replace):
                    transaction.commit(
                        published_files.withColumn("batch", lit(batch_id))
                    )
                    return published_files

    def _without(self, files: DataFrame, failed: DataFrame, n_failed: int) -> DataFrame:
        self._n_failed += n_failed
        self._left.append(
            files.join(failed, _DELIVERY_COLUMNS).select(*_UNPROCESSED_COLUMNS)
        )
        return files.join(failed, _DELIVERY_COLUMNS, "left_anti")

    def _archive(self, files: DataFrame) -> None:
        """Archive published files. A failed move fails the run, but only after all other batches have completed."""
        with self._run.stage("archive", files):
            files_to_move = files.select(*DELIVERY_KEY, "path", *VERSION)
            move_results, failure_metrics = materialize_with_metrics(
                move_files(
                    files_to_move, self._lake.archive, self._lake.originals_folder
                ).hint("rebalance"),
                "moves",
                n_files=count("problem"),
                example=F.min(concat("path", lit(": "), "problem")),
            )
        error = col("problem")
        self._run.audit(
            move_results,
            "archive",
            when(error.isNull(), OK).otherwise(FAILED),
            detail=error,
        )
        self._n_stuck += failure_metrics["n_files"]
        self._example_stuck = self._example_stuck or failure_metrics["example"]
