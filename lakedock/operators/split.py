"""Split rows into valid and invalid DataFrames that together contain every input row exactly once."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import contextmanager
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import lit

from lakedock.functions.rules import violates_rule, validity_flag


class ValidationSplit(NamedTuple):
    valid: DataFrame
    invalid: DataFrame


def split(rows: DataFrame, rule: Column) -> ValidationSplit:
    """Split ``rows`` by ``rule`` using plain filters, which Spark pushes down into a Parquet scan."""
    return ValidationSplit(rows.filter(rule), rows.filter(violates_rule(rule)))


@contextmanager
def split_cached(rows: DataFrame, rule: Column) -> Iterator[ValidationSplit]:
    """Split ``rows`` by ``rule``, caching the input until the context exits so that it is evaluated only once.

    Use this when ``rows`` is expensive to compute, such as parsed CSV. Parquet is cheaper to scan twice.
    """
    was_cached = rows.is_cached
    cached_df = rows if was_cached else rows.persist()
    try:
        yield split(cached_df, rule)
    finally:
        if not was_cached:
            cached_df.unpersist()


def with_flag(rows: DataFrame, rule: Column) -> DataFrame:
    """Add a ``flag`` column that marks each row as valid or invalid under ``rule``."""
    if "flag" in (name.lower() for name in rows.columns):
        raise ValueError("The rows already have a column named flag")
    return rows.withColumn("flag", validity_flag(rule))


def union_with_flag(valid: DataFrame, invalid: DataFrame) -> DataFrame:
    """Union the valid and invalid rows, adding a ``flag`` column that identifies which input each came from."""
    return with_flag(valid, lit(True)).unionByName(with_flag(invalid, lit(False)))
