"""Split a DataFrame of files into consecutive batches of bounded size."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from lakedock.operators.running import (
    RunningSum,
    assign_range_blocks,
    with_running_aggregates,
)
from lakedock.session import materialize

# File names contain the delivery timestamp, so this sorts files in the order they were sent.
_SORT_COLUMNS = ["file_name", "source"]


@dataclass(frozen=True)
class BatchLimits:
    """Size limits for a batch.

    Attributes:
        n_bytes: maximum total size, which bounds the work lost on failure. A larger file gets its own batch.
        n_files: maximum file count, which bounds the list of paths Spark uses to plan a scan.
    """

    n_bytes: int = 2**40
    n_files: int = 20_000

    def __post_init__(self) -> None:
        if self.n_bytes < 0 or self.n_files < 1:
            raise ValueError(f"No batch can keep to {self}")


def iter_batches(
    files: DataFrame, n_files: int, n_bytes: int, limits: BatchLimits
) -> Iterator[DataFrame]:
    """Yield batches of ``files`` in file name and source order, given their total ``n_files`` and ``n_bytes``.

    Each batch greedily takes as many files as fit the limits, and at least one. It therefore depends only on
    the remaining files, so a restart produces the same batches. The sort and running totals are computed once,
    in parallel, and each batch is then a range of the materialized table.
    """
    if n_files <= limits.n_files and n_bytes <= limits.n_bytes:
        yield from [files] if n_files else []
        return
    running_totals = {
        "files_before": RunningSum(lit(1)),
        "bytes_before": RunningSum(col("n_bytes")),
    }
    blocked_df = assign_range_blocks(files.withColumn("queue", lit(0)), _SORT_COLUMNS)
    queue = materialize(
        with_running_aggregates(blocked_df, ["queue"], _SORT_COLUMNS, running_totals),
        "queue",
    )
    file_index = col("files_before")
    files_done = bytes_done = 0
    while files_done < n_files:
        cumulative_bytes = col("bytes_before") + col("n_bytes")
        fits_batch = (cumulative_bytes - bytes_done <= limits.n_bytes) | (
            file_index == files_done
        )
        batch = queue.filter(
            (file_index >= files_done)
            & (file_index < files_done + limits.n_files)
            & fits_batch
        )
        files_done, bytes_done = batch.agg(
            F.max(file_index) + 1, F.max(cumulative_bytes)
        ).first()
        yield batch.select(*files.columns)
