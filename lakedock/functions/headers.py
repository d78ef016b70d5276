"""Parse and validate CSV headers. Column names are matched case-insensitively and are not trimmed."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array,
    array_position,
    array_remove,
    concat,
    lit,
    lower,
    regexp_replace,
    size,
    transform,
    when,
)

from lakedock.functions import csv_line
from lakedock.functions.text import is_blank, strip_trailing_cr

STANDARD = "standard"
NONSTANDARD = "nonstandard"


def parse_header_fields(header: Column) -> Column:
    """Parse a raw header line into column names, preserving case. A null or blank line yields an empty array."""
    line = strip_trailing_cr(regexp_replace(header, "^\N{BYTE ORDER MARK}", ""))
    return when(~is_blank(line), csv_line.parse_fields(line)).otherwise(
        array().cast("array<string>")
    )


def normalize_header_names(header: Column) -> Column:
    """Parse a raw header line into lowercase column names, as expected by the other functions in this module."""
    return transform(parse_header_fields(header), lambda name: lower(name))


def deduplicate_header_names(header: Column) -> Column:
    """Return normalized names, replacing empty ones with ``_c<index>`` and suffixing duplicates with their 0-based index."""

    def deduplicate_names(names: Column) -> Column:
        def disambiguate_name(name: Column, index: Column) -> Column:
            is_duplicate = size(array_remove(names, name)) < size(names) - 1
            indexed_name = concat(
                when(name == "", "_c").otherwise(name), index.cast("string")
            )
            return when((name == "") | is_duplicate, indexed_name).otherwise(name)

        return transform(names, disambiguate_name)

    # Wrap the names in a single-element array so the header is parsed once rather than on every reference.
    return transform(array(normalize_header_names(header)), deduplicate_names)[0]


def column_name_array(columns: Sequence[str]) -> Column:
    return array(*(lit(name.lower()) for name in columns))


def count_name_occurrences(names: Column, name: str) -> Column:
    return size(names) - size(array_remove(names, name.lower()))


def column_position(names: Column, name: str) -> Column:
    """Return the 0-based index of ``name``, or null unless it appears exactly once in the header."""
    return when(
        count_name_occurrences(names, name) == 1,
        array_position(names, name.lower()) - 1,
    ).cast("int")


def classify_header(
    names: Column, columns: Sequence[str], required: Sequence[str]
) -> Column:
    """Return a header status indicating whether the file can be validated and, if not, why.

    ``empty``, ``no_<column>`` and ``ambiguous_<column>`` mean that it cannot. ``standard`` means the
    header matches ``columns`` exactly and in order, and ``nonstandard`` covers any other usable header.
    """
    status = when(size(names) == 0, "empty")
    for name in required:
        n_occurrences = count_name_occurrences(names, name)
        status = status.when(n_occurrences == 0, f"no_{name}").when(
            n_occurrences > 1, f"ambiguous_{name}"
        )
    return status.when(names == column_name_array(columns), STANDARD).otherwise(
        NONSTANDARD
    )
