"""String helpers for blank handling, published value normalization, glob matching and list formatting."""

from __future__ import annotations

import re

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_join,
    btrim,
    col,
    left,
    length,
    lit,
    nullif,
    substring,
    when,
)

# Characters up to and including U+0020. The CSV reader skips lines with only these, and the CSV writer trims them.
BLANK_CHARACTERS = "".join(map(chr, range(0x21)))

# Substituted by readers for bytes that are not valid UTF-8.
REPLACEMENT_CHARACTER = "\N{REPLACEMENT CHARACTER}"


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks from the source header."""
    return col("`" + name.replace("`", "``") + "`")


def strip_blanks(text: Column) -> Column:
    """Trim leading and trailing blank characters from ``text``."""
    # Check for padding first: it is rare, and trimming by a character set is slow even with nothing to trim.
    return when(is_padded(text), btrim(text, lit(BLANK_CHARACTERS))).otherwise(text)


def null_if_empty(text: Column) -> Column:
    return nullif(text, lit(""))


def as_published(text: Column) -> Column:
    """Return ``text`` as it would be read back from a published CSV file: trimmed, and null if empty."""
    return null_if_empty(strip_blanks(text))


def is_blank(text: Column) -> Column:
    """Check whether ``text`` is empty or contains only blank characters. Return null for null input."""
    return text.rlike(r"^[\x00-\x20]*+\z")


def is_padded(text: Column) -> Column:
    """Check whether ``text`` starts or ends with a blank character. Return null for null input."""
    # Compare bytes: in UTF-8 a byte up to 0x20 is always a full character, and reading the last byte needs no scan.
    text_bytes = text.cast("binary")
    space = lit(b" ")
    return (text != "") & (
        (substring(text_bytes, 1, 1) <= space) | (substring(text_bytes, -1, 1) <= space)
    )


def strip_trailing_cr(line: Column) -> Column:
    """Remove the trailing CR left when CRLF-terminated lines are split on LF."""
    return when(line.endswith("\r"), left(line, length(line) - 1)).otherwise(line)


def matches_glob(file_name: Column, pattern: str) -> Column:
    """Check whether a file name matches a glob, where ``*`` matches any string and ``?`` any single character."""
    escaped = re.sub(r"([\\%_])", r"\\\1", pattern)
    return file_name.like(escaped.replace("*", "%").replace("?", "_"))


def join_with_commas(values: Column) -> Column:
    """Join an array into a comma-separated string, or return null if the result is empty."""
    return null_if_empty(array_join(values, ","))
