"""Column expressions that find and replace text spans. Offsets are in code points, and end offsets are exclusive."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_join,
    array_max,
    arrays_zip,
    call_function,
    coalesce,
    concat,
    concat_ws,
    decode,
    encode,
    floor,
    get,
    greatest,
    length,
    lit,
    log2,
    regexp_extract_all,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    substr,
    transform,
    when,
)

_MATCHES_SCHEMA = "array<struct<start:int,end:int,value:string,before:string>>"
_CONTEXT_LENGTH = 40

# UTF-32 uses four bytes per code point, so substrings can be sliced without scanning from the start of the text.
_FIXED_WIDTH = "UTF-32"
_BYTES_PER_POINT = 4
_BYTE_ORDER_MARK = b"\x00\x00\xfe\xff"


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` only once even if ``body`` uses it inside a lambda."""
    return transform(F.array(value), lambda bound: body(bound))[0]


def running(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an inclusive prefix scan of an integer array in O(n log n). 0 must be the identity of ``combine``."""

    def scan_step(acc: Column, step: Column) -> Column:
        stride = call_function("shiftleft", lit(1), step)
        return transform(
            acc, lambda x, i: combine(x, coalesce(get(acc, i - stride), lit(0)))
        )

    def scan(array: Column) -> Column:
        steps = sequence(lit(0), floor(log2(size(array) + 1)).cast("int"))
        return aggregate(steps, array.cast("array<int>"), scan_step)

    return let(values, scan)


def find_matches(text: Column, pattern: str, group: int = 0) -> Column:
    """Return the leftmost non-overlapping matches of a Java regex ``pattern``, which must not match the empty string.

    Each match has ``start``, ``end``, the ``value`` of capture ``group``, and ``before``, the last few characters
    since the previous match. A null text or one without matches is scanned only once and gives an empty array.
    """

    def with_offsets(matches: Column, gaps: Column) -> Column:
        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        values = regexp_extract_all(text, lit(pattern), group) if group else matches
        return transform(
            arrays_zip(
                running(lengths, lambda a, b: a + b).alias("end"), values.alias("value")
            ),
            lambda match, i: struct(
                (match["end"] - length(matches[i])).alias("start"),
                match["end"].alias("end"),
                match["value"].alias("value"),
                right(gaps[i], lit(_CONTEXT_LENGTH)).alias("before"),
            ),
        )

    def build_spans(matches: Column) -> Column:
        match_spans = let(
            split(text, pattern), lambda gaps: with_offsets(matches, gaps)
        )
        return when(size(matches) > 0, match_spans).otherwise(
            F.array().cast(_MATCHES_SCHEMA)
        )

    return let(regexp_extract_all(text, lit(pattern), 0), build_spans)


def format_spans(spans: Column) -> Column:
    """Format spans as a comma-separated list of ``kind:start:end``."""
    formatted = transform(
        spans, lambda span: concat_ws(":", span["kind"], span["start"], span["end"])
    )
    return array_join(formatted, ",")


def replace_spans(text: Column, spans: Column, placeholder: str) -> Column:
    """Replace ``spans`` in ``text`` with ``placeholder``, merging overlapping or adjacent spans into one."""

    def rebuild_text(encoded: Column, sorted_spans: Column, max_ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            slice_bytes = substr(
                encoded, start * _BYTES_PER_POINT + 1, (end - start) * _BYTES_PER_POINT
            )
            # The decoder strips one leading BOM, so prepend one to preserve a U+FEFF that belongs to the text.
            return decode(concat(lit(_BYTE_ORDER_MARK), slice_bytes), _FIXED_WIDTH)

        def gap_with_placeholder(span: Column, i: Column) -> Column:
            prev_end = coalesce(get(max_ends, i - 1), lit(0))
            return when(
                (i == 0) | (span["start"] > prev_end),
                concat(slice_text(prev_end, span["start"]), lit(placeholder)),
            )

        return concat(
            array_join(transform(sorted_spans, gap_with_placeholder), ""),
            slice_text(array_max(max_ends), length(text)),
        )

    def replace_sorted_spans(sorted_spans: Column) -> Column:
        max_ends = running(sorted_spans["end"], greatest)
        replaced = let(
            encode(text, _FIXED_WIDTH),
            lambda encoded: let(
                max_ends, lambda ends: rebuild_text(encoded, sorted_spans, ends)
            ),
        )
        return when(size(sorted_spans) > 0, replaced).otherwise(text)

    bounds = transform(
        spans,
        lambda span: struct(span["start"].alias("start"), span["end"].alias("end")),
    )
    return let(sort_array(bounds), replace_sorted_spans)
