"""Deterministic exact-size sampling that depends only on row values and a seed, not on partitioning or order."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    least,
    lit,
    log,
    sequence,
    shiftrightunsigned,
)

from lakedock.functions.hashes import row_hash
from lakedock.operators.ranking import top_n_per_key
from lakedock.session import materialize

_MANTISSA_BITS = 52

# Two independent 64-bit hashes that together identify a row.
_DIGEST_COLUMNS = ["_high", "_low"]


def _hash_to_exponential(*columns: Column) -> Column:
    """Derive a deterministic standard exponential variate from the hash of ``columns``."""
    bits = shiftrightunsigned(row_hash(*columns), 64 - _MANTISSA_BITS)
    return -log((bits.cast("double") + 0.5) / float(2**_MANTISSA_BITS))


def sample_per_key(
    rows: DataFrame, keys: Sequence[str], size: int, seed: int
) -> DataFrame:
    """Sample ``size`` rows per key without replacement, or all rows of a key that has fewer.

    Each row gets an exponential arrival time and the earliest are selected. Duplicate rows are separate
    candidates but have the same hash, so they are counted first. Of ``m`` copies only the earliest
    ``size`` can be selected, and their times are generated directly: after the ``i``-th of ``m``
    exponential arrivals, the wait for the next is exponential with rate ``m - i``.

    Selection shuffles only keys and digests. A second scan then fetches the full sampled rows.
    """
    data_cols = [col(name) for name in rows.columns]
    digest_cols = [col(name) for name in _DIGEST_COLUMNS]
    hashed_df = rows.withColumns(
        {name: row_hash(lit(name), *data_cols) for name in _DIGEST_COLUMNS}
    )
    copy_index = col("_copy")
    n_copies = col("_copies")
    wait_time = _hash_to_exponential(lit(seed), copy_index, *digest_cols) / (
        n_copies - copy_index
    )
    candidates = (
        hashed_df.groupBy(*keys, *digest_cols)
        .agg(count("*").alias("_copies"))
        .withColumn("_copy", explode(sequence(lit(0), least(n_copies, lit(size)) - 1)))
        .withColumn(
            "_time",
            F.sum(wait_time).over(
                Window.partitionBy(*keys, *digest_cols).orderBy(copy_index)
            ),
        )
    )
    sampled_digests = materialize(
        top_n_per_key(candidates, keys, [col("_time"), *digest_cols], size).select(
            *digest_cols
        ),
        "drawn",
    )
    return (
        hashed_df.join(sampled_digests, _DIGEST_COLUMNS, "left_semi")
        .distinct()
        .join(sampled_digests, _DIGEST_COLUMNS)
        .select(*data_cols)
    )
