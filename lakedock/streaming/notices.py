"""Reject notices for rows without an image, deduplicated by product and delivery day."""

from __future__ import annotations

from collections.abc import Iterable
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, collect_set
from pyspark.sql.streaming import StreamingQuery

from lakedock.catalog import PRODUCT_KEY
from lakedock.functions.rules import has_image
from lakedock.functions.times import day_of, month_of
from lakedock.operators.split import split
from lakedock.session import materialize_with_metrics
from lakedock.sources import storage
from lakedock.sources.readers import create_empty_df
from lakedock.sources.sinks import Layout, write_parquet
from lakedock.streaming.runner import start

_NOTICE_KEY = [*PRODUCT_KEY, "day"]
_SCHEMA = "source string, product_id string, day date, month string"


def _read_issued_notices(
    spark: SparkSession, folder: str, months: Iterable[str] | None = None
) -> DataFrame:
    """Read the notices for ``months``, or for all months by default. Other partitions are not listed."""
    paths = (
        [folder]
        if months is None
        else [storage.join(folder, f"month={month}") for month in sorted(months)]
    )
    existing_paths = [
        storage.escape_glob(path) for path in paths if storage.exists(spark, path)
    ]
    if not existing_paths:
        return create_empty_df(spark, _SCHEMA)
    return (
        spark.read.schema(_SCHEMA).option("basePath", folder).parquet(*existing_paths)
    )


def issue_notices(notices: DataFrame, folder: str) -> None:
    """Append the ``notices`` that are not already in ``folder``. The write is idempotent."""
    notices = notices.distinct().withColumn("month", month_of(col("day")))
    # Distinct days are few enough to collect, and let the scan prune the partitions and files of all other days.
    notices, metrics = materialize_with_metrics(
        notices, "notices", days=collect_set(col("day").cast("string"))
    )
    months = {day.rpartition("-")[0] for day in metrics["days"]}
    days = [date.fromisoformat(day) for day in metrics["days"]]
    issued_df = _read_issued_notices(notices.sparkSession, folder, months).filter(
        col("day").isin(days)
    )
    new_df = (
        notices.join(issued_df, _NOTICE_KEY, "left_anti")
        .hint("rebalance", "month")
        .sortWithinPartitions("month", "day")
    )
    write_parquet(new_df, folder, Layout(folders=["month"], replaces="nothing"))


def start_reject_notices(
    rows: DataFrame, folder: str, checkpoint: str, every: str | None = None
) -> StreamingQuery:
    """Append a notice to ``folder`` the first time a product is rejected on a given day.

    Notices are deduplicated against the output table. Rows can arrive arbitrarily late, so a
    state store could never evict a key and would grow without bound.
    """
    rejects = split(rows, has_image()).invalid.filter(col("product_id").isNotNull())
    notices = rejects.select(*PRODUCT_KEY, day_of(col("delivered_at")).alias("day"))
    return start(
        notices, lambda batch_df, _: issue_notices(batch_df, folder), checkpoint, every
    )


def read_notices(spark: SparkSession, folder: str) -> DataFrame:
    """Return all notices issued so far."""
    return _read_issued_notices(spark, folder).select(*_NOTICE_KEY)
