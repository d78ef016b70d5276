"""Migrate an archive to another file system, such as an object store."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, concat, count, count_if, lit, when

from lakedock.catalog import DELIVERY_KEY
from lakedock.plans.lake import default_originals_path
from lakedock.plans.run import Run, log
from lakedock.session import Scratch, materialize, materialize_with_metrics
from lakedock.sources import storage
from lakedock.sources.file_tasks import ARCHIVE_CONFLICT_ERROR
from lakedock.sources.files import list_files, move_files, is_same_file_system


def transfer_archive(
    spark: SparkSession,
    old_archive: str,
    new_archive: str,
    originals: str | None = None,
) -> DataFrame:
    """Move every file in the per-source folders of ``old_archive``, regardless of name, to ``new_archive``.

    Spark tasks copy the files in parallel. A copy gets its final name only after it is read back and its SHA-256
    matches the original's, and only then is the original moved out of ``old_archive``. It is not deleted but
    renamed into ``originals``, a folder on the same file system that defaults to a sibling of ``old_archive``.

    Returns one row per file with its ``n_bytes`` and ``outcome``: ``moved`` (including when the destination already
    had identical content) or ``conflict`` (the destination has different content under that name, and both files
    are left untouched). Any other failure is raised after the remaining files are moved. An interrupted transfer
    is safe to retry.
    """
    originals = originals or default_originals_path(old_archive)
    for inner, outer in (
        (new_archive, old_archive),
        (old_archive, new_archive),
        (originals, old_archive),
        (originals, new_archive),
    ):
        storage.require_outside_output(spark, inner, outer)
    if not is_same_file_system(spark, old_archive, originals):
        raise ValueError(f"{originals} must be on the file system of {old_archive}")

    error = col("problem")
    failure_message = when(
        error != ARCHIVE_CONFLICT_ERROR, concat("path", lit(": "), error)
    )
    with Run(f"transfer of {old_archive} to {new_archive}") as run, run.stage(
        "archive"
    ), Scratch(spark) as scratch:
        # Materialize the listing first so that a retried task still sees the files it has already moved.
        files = materialize(list_files(spark, old_archive), "listing")
        move_results, metrics = materialize_with_metrics(
            move_files(files, new_archive, originals, by_copy=True),
            "moves",
            n_moved=count_if(error.isNull()),
            n_conflicts=count_if(error == ARCHIVE_CONFLICT_ERROR),
            n_failed=count(failure_message),
            example=F.min(failure_message),
        )
        if metrics["n_failed"]:
            raise OSError(
                "{n_failed} files could not be transferred, such as {example}".format(
                    **metrics
                )
            )
        log.info(
            "SUCCESS: transferred %(n_moved)d files, left %(n_conflicts)d in conflict",
            metrics,
        )
        outcome = when(error.isNull(), "moved").otherwise("conflict")
        return scratch.keep(
            move_results.select(*DELIVERY_KEY, "n_bytes", outcome.alias("outcome")),
            "transfer",
        )
