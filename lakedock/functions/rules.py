"""Validation rules. A rule is a boolean column; a row is valid only if the rule evaluates to true."""

from __future__ import annotations

import operator
from functools import reduce

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_compact,
    array_distinct,
    coalesce,
    count,
    lit,
    lower,
    transform,
    when,
)

from lakedock.catalog import INVALID, VALID
from lakedock.functions.text import column


def required(*names: str) -> Column:
    """Build a rule requiring all named columns to be non-null. Any string passes, even a single space."""
    return reduce(
        operator.and_, (column(name).isNotNull() for name in names), lit(True)
    )


def has_image() -> Column:
    """Build the default catalog rule: a product can be listed only if it has an image."""
    return required("image")


def violates_rule(rule: Column) -> Column:
    """Return the null-safe negation of ``rule``, so rows where it is null are marked invalid rather than dropped."""
    return ~coalesce(rule, lit(False))


def validity_flag(rule: Column) -> Column:
    """Label each row ``valid`` or ``invalid`` according to ``rule``. The result is never null."""
    return when(rule, VALID).otherwise(INVALID)


def validity_counts(rule: Column) -> list[Column]:
    """Return the aggregate expressions ``n_rows``, ``n_valid`` and ``n_invalid``."""
    return [
        count("*").alias("n_rows"),
        count(when(rule, True)).alias("n_valid"),
        count(when(violates_rule(rule), True)).alias("n_invalid"),
    ]


def normalize_required_columns(required_columns: Column) -> Column:
    """Lowercase and deduplicate a source's required columns, defaulting to ``image`` if the list is null."""
    names = transform(array_compact(required_columns), lambda name: lower(name))
    return coalesce(array_distinct(names), array(lit("image")))
