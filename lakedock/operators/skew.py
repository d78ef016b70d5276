"""Detect skewed keys, so that joins and running aggregates can spread them across tasks.

Adaptive query execution splits a skewed join only if both sides come directly from a shuffle and nothing
downstream relies on the join's partitioning. A join with an aggregate on the same key meets neither condition.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    col,
    desc,
    explode,
    least,
    lit,
    pmod,
    sequence,
    spark_partition_id,
    when,
    xxhash64,
)

from lakedock.operators.running import assign_range_blocks

SKEW_THRESHOLD_ROWS = 100_000
MAX_CROWDED_KEYS = 100_000
MAX_SALTS = 4096

# Expected sample size for a key at the skew threshold, enough to estimate its row count to within about 10%.
_SAMPLE_ROWS_AT_THRESHOLD = 100


class SkewedKeys:
    """The keys that occur more than ``crowded_rows`` times in ``rows``, estimated eagerly from a sample.

    If no keys are skewed, the methods return plain plans. Otherwise the keys are broadcast, which is safe:
    only a hash and a task count are stored for each of the ``MAX_CROWDED_KEYS`` most frequent keys. Any key
    beyond that limit has less than 1/100,000 of the rows and is not split. The estimate therefore only
    affects how work is distributed, never the result.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        crowded_rows: int = SKEW_THRESHOLD_ROWS,
    ) -> None:
        self._keys = list(keys)
        sample_fraction = min(1.0, _SAMPLE_ROWS_AT_THRESHOLD / crowded_rows)
        n_tasks = least(
            ceil(col("count") / (crowded_rows * sample_fraction)), lit(MAX_SALTS)
        )
        self._found = (
            rows.select(xxhash64(*keys).alias("_key_hash"))
            .sample(sample_fraction, seed=0)
            .groupBy("_key_hash")
            .count()
            .filter(col("count") > crowded_rows * sample_fraction)
            .orderBy(desc("count"))
            .limit(MAX_CROWDED_KEYS)
            .select("_key_hash", n_tasks.alias("_tasks"))
            .toArrow()
        )

    def __len__(self) -> int:
        return self._found.num_rows

    def with_block(self, rows: DataFrame, order_by: Sequence[str]) -> DataFrame:
        """Add a ``block`` column for running aggregates: range blocks for skewed keys, and null for other keys."""
        if not self:
            return rows.withColumn("block", lit(None).cast("int"))
        annotated_df = self._with_tasks(rows)
        is_skewed = col("_tasks") > 1
        skewed_df = assign_range_blocks(
            annotated_df.filter(is_skewed), [*self._keys, *order_by]
        )
        return skewed_df.unionByName(
            annotated_df.filter(~is_skewed), allowMissingColumns=True
        ).drop("_tasks")

    def join(self, rows: DataFrame, lookup: DataFrame, how: str = "inner") -> DataFrame:
        """Join ``rows`` to ``lookup``, which must have one row per key, salting skewed keys across tasks.

        Only the lookup rows of skewed keys are replicated. The salt is a hash of the row and its partition ID,
        so duplicate rows are also spread out and task retries assign the same salts. ``how`` is ``inner``,
        ``left``, ``left_semi`` or ``left_anti``.
        """
        if not self:
            return rows.join(lookup, self._keys, how)
        n_tasks = col("_tasks")
        salt = when(
            n_tasks > 1, pmod(xxhash64(spark_partition_id(), *rows.columns), n_tasks)
        ).otherwise(0)
        salted_df = self._with_tasks(rows).withColumn("_salt", salt)
        replicated_lookup = self._with_tasks(lookup).withColumn(
            "_salt", explode(sequence(lit(0), n_tasks - 1))
        )
        return (
            salted_df.drop("_tasks")
            .join(replicated_lookup.drop("_tasks"), [*self._keys, "_salt"], how)
            .drop("_salt")
        )

    def _with_tasks(self, rows: DataFrame) -> DataFrame:
        skewed_keys = broadcast(rows.sparkSession.createDataFrame(self._found))
        hashed_df = rows.withColumn("_key_hash", xxhash64(*self._keys))
        return (
            hashed_df.join(skewed_keys, "_key_hash", "left")
            .drop("_key_hash")
            .fillna(1, ["_tasks"])
        )


def salted_join(
    rows: DataFrame, lookup: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Detect skewed keys and apply ``SkewedKeys.join``. The key columns of ``rows`` should be cheap to read twice."""
    return SkewedKeys(rows, keys).join(rows, lookup, how)
