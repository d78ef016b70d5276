"""Check that two tables contain the same rows, without shuffling either of them."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, lit

from lakedock.functions.hashes import checksum
from lakedock.functions.text import column


class ReconciliationError(RuntimeError):
    """Raised when a job's output does not match its input."""


def require_matching_totals(
    expected: DataFrame,
    actual: DataFrame,
    keys: Sequence[str],
    measures: Sequence[str],
    description: str,
) -> None:
    """Raise ``ReconciliationError`` unless both summaries have the same total for every measure and key."""
    signed_dfs = [
        summary.select(*keys, *((col(name) * sign).alias(name) for name in measures))
        for summary, sign in ((actual, 1), (expected, -1))
    ]
    diff_df = (
        signed_dfs[0]
        .unionByName(signed_dfs[1])
        .groupBy(*keys)
        .agg(*(F.sum(name).alias(name) for name in measures))
    )
    mismatch = diff_df.filter(
        greatest(lit(False), *(col(name) != 0 for name in measures))
    ).first()
    if mismatch is not None:
        raise ReconciliationError(
            f"{description}: found minus expected is {mismatch.asDict()}"
        )


def require_same_rows(expected: DataFrame, actual: DataFrame, description: str) -> None:
    """Raise ``ReconciliationError`` unless the row counts and 64-bit checksums match, including duplicate rows."""
    columns = [column(name) for name in expected.columns]
    expected, actual = (
        df.agg(count("*").alias("n_rows"), checksum(*columns).alias("checksum"))
        for df in (expected, actual)
    )
    require_matching_totals(expected, actual, [], ["n_rows", "checksum"], description)
