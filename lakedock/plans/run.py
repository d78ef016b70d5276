"""Run tracking: a human-readable text log and an audit table for reporting.

Both use the formats expected by ``lakedock.reports.logs`` and ``lakedock.reports.runs``.
"""

from __future__ import annotations

import logging
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import datetime, timezone
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import lit

from lakedock.catalog import DELIVERY_KEY, FAILED, OK
from lakedock.sources import storage
from lakedock.sources.readers import create_empty_df, read_parquet
from lakedock.sources.sinks import Layout, write_parquet
from lakedock.sources.tables import SCHEMAS

# Text log entry format: timestamp, level, message.
LOG_FORMAT = "%(asctime)s - %(levelname)s - %(message)s"

log = logging.getLogger("lakedock")


def _utc_now() -> Column:
    return lit(datetime.now(timezone.utc).replace(tzinfo=None).isoformat()).cast(
        "timestamp_ntz"
    )


def log_success(step: str, n_rows: int) -> None:
    log.info("SUCCESS: %s %d rows", step, n_rows)


class Run:
    """A single job run. Logs its start and end when used as a context manager."""

    def __init__(self, subject: str, audit_folder: str | None = None) -> None:
        self.run_id = uuid.uuid4().hex
        self._subject = subject
        self.audit_folder = audit_folder
        self._deferred: list[DataFrame] | None = None

    def __enter__(self) -> Run:
        log.info("STARTING: %s", self._subject)
        return self

    def __exit__(self, *exc_info: object) -> None:
        log.info("END")

    def audit(
        self,
        deliveries: DataFrame,
        stage: str,
        status: Column | str = OK,
        n_rows: Column | int | None = None,
        detail: Column | str | None = None,
    ) -> None:
        """Append one audit event per delivery. Event fields can be literals or columns of ``deliveries``."""
        if self.audit_folder is None:
            return
        events = deliveries.select(
            lit(self.run_id).alias("run_id"),
            *DELIVERY_KEY,
            lit(stage).alias("stage"),
            lit(status).alias("status"),
            lit(n_rows).cast("bigint").alias("n_rows"),
            lit(detail).cast("string").alias("detail"),
            _utc_now().alias("logged_at"),
        )
        if self._deferred is None:
            self._append([events])
        else:
            self._deferred.append(events)

    @contextmanager
    def auditing_together(self) -> Iterator[None]:
        """Buffer audit events and flush them in one write on exit, even on failure. Each keeps its own timestamp."""
        self._deferred = []
        try:
            yield
        finally:
            events, self._deferred = self._deferred, None
            self._append(events)

    def _append(self, events: list[DataFrame]) -> None:
        if events:
            write_parquet(
                reduce(DataFrame.unionByName, events),
                self.audit_folder,
                Layout(replaces="nothing"),
            )

    @contextmanager
    def stage(self, stage: str, deliveries: DataFrame | None = None) -> Iterator[None]:
        """Log any exception raised in the block, audit it for ``deliveries`` if given, and re-raise it."""
        try:
            yield
        except Exception as error:
            log.error("FAILURE: %s %s", stage, error)
            if deliveries is not None:
                self.audit(deliveries, stage, FAILED, detail=str(error))
            raise


def read_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Read the audit events of all runs from ``folder``, or return an empty DataFrame if it doesn't exist yet."""
    if not storage.exists(spark, folder):
        return create_empty_df(spark, SCHEMAS["run_events"])
    return read_parquet(spark, folder, SCHEMAS["run_events"])
