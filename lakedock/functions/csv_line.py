r"""Parse and validate raw CSV lines to detect problems that Spark's permissive CSV reader does not report.

A quoted field ends at the closing quote, or at the end of the line if it is unterminated. Inside it,
``\"`` is an escaped quote and ``\\`` an escaped backslash. An unquoted field ends at the next comma. The
patterns use possessive quantifiers to avoid backtracking and recursion on long lines.
"""

from __future__ import annotations

import re
from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    concat,
    length,
    lit,
    regexp_extract,
    regexp_extract_all,
    regexp_replace,
    replace,
    size,
    split,
    transform,
    when,
)

_QUOTED_TEXT = r'(?:[^"\\]++|\\.?)*+'
_ANY_FIELD = rf'"{_QUOTED_TEXT}(?:"[^,]*+)?|[^,]*+'
_WELL_FORMED_FIELD = r'(?:"(?:[^"\\\r\n]++|\\[^\r\n])*+"|(?!")[^,\r\n]*+)'


def _split_raw_fields(line: Column) -> Column:
    return regexp_extract_all(concat(lit(","), line), lit(rf"(?s),({_ANY_FIELD})"))


def _unquote_field(field: Column) -> Column:
    """Unquote and unescape a field. A field with text after its closing quote is returned unchanged."""
    quoted_pattern = rf'(?s)^"({_QUOTED_TEXT})"?\z'
    unescaped = regexp_replace(
        regexp_extract(field, quoted_pattern, 1), r'\\(["\\])', "$1"
    )
    return when(field.rlike(quoted_pattern), unescaped).otherwise(field)


def parse_fields(line: Column) -> Column:
    """Parse a line into an array of all its field values. Empty fields become empty strings."""
    return transform(_split_raw_fields(line), _unquote_field)


def parse_export_fields(record: Column) -> Column:
    """Parse a spreadsheet export record, where quotes are escaped by doubling. Empty fields become null."""
    raw_fields = regexp_extract_all(
        concat(lit(","), record), lit(r',((?:"(?:[^"]++|"")*+)?+[^,]*+)')
    )

    def parse_value(field: Column) -> Column:
        unquoted = replace(field.substr(lit(2), length(field) - 2), lit('""'), lit('"'))
        return (
            when(field.isin("", '""'), None)
            .when(field.like('"%"'), unquoted)
            .otherwise(field)
        )

    return transform(
        when(record.contains('"'), raw_fields).otherwise(split(record, ",")),
        parse_value,
    )


def is_well_formed(line: Column, header: Sequence[str]) -> Column:
    """Check that a line is one correctly quoted row with as many fields as ``header``, and not a repeated header."""
    header_pattern = ",".join(f'(?:{name}|"{name}")' for name in map(re.escape, header))
    return line.rlike(
        rf"^(?!{header_pattern}\z){_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD}){{{len(header) - 1}}}+\z"
    )


def malformed_reason(line: Column, header: Sequence[str]) -> Column:
    """Return why a permissive read would pad, truncate or misparse a non-blank line, or null if it is well formed."""
    n_fields = size(_split_raw_fields(line))
    return (
        when(is_well_formed(line, header), None)
        .when(line.contains("\r") | line.contains("\n"), "line_break")
        .when(
            ~line.rlike(rf"^{_WELL_FORMED_FIELD}(?:,{_WELL_FORMED_FIELD})*+\z"),
            "bad_quote",
        )
        .when(n_fields < len(header), "too_few_fields")
        .when(n_fields > len(header), "too_many_fields")
        .otherwise("repeated_header")
    )
