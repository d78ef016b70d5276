"""Strict numeric parsing of catalog strings. Invalid values become null instead of being rounded or failing the job."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import when

PRICE_TYPE = "decimal(12,2)"

_SIZE_PATTERN = r"[0-9]{1,9}"
_PRICE_PATTERN = r"[0-9]{1,10}(?:\.[0-9]{1,2})?"


def _matches_trimmed(text: Column, pattern: str) -> Column:
    return text.rlike(rf"^[\x00-\x20]*+{pattern}[\x00-\x20]*+\z")


def to_size(text: Column) -> Column:
    """Parse an integer of up to nine digits, ignoring padding. Return null for any other value."""
    return when(_matches_trimmed(text, _SIZE_PATTERN), text.try_cast("int"))


def to_price(text: Column) -> Column:
    """Parse a decimal of up to ten integer and two fractional digits, ignoring padding. Return null otherwise."""
    return when(_matches_trimmed(text, _PRICE_PATTERN), text.try_cast(PRICE_TYPE))


def is_invalid_size(text: Column) -> Column:
    """Check whether a value cannot be parsed as a size. Null and blank values are not considered invalid."""
    return text.isNotNull() & ~_matches_trimmed(text, f"(?:{_SIZE_PATTERN})?")


def is_invalid_price(text: Column) -> Column:
    """Check whether a value cannot be parsed as a price. Null and blank values are not considered invalid."""
    return text.isNotNull() & ~_matches_trimmed(text, f"(?:{_PRICE_PATTERN})?")
