"""Trigram inverted index, searched with Boolean queries derived from regular expressions (Cox, 2012).

Documents are grouped into blocks of 64, and each posting is a bitmap of the documents in a block that contain a
trigram. Intersection and union are single bitwise operations, and frequent trigrams do not need long posting lists.
"""

from __future__ import annotations

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_or,
    call_function,
    coalesce,
    col,
    collect_list,
    explode,
    lit,
    lower,
    map_from_entries,
    pmod,
    regexp_replace,
    sequence,
    shiftright,
    struct,
    substr,
    try_element_at,
    when,
    xxhash64,
)

_BLOCK_BITS = 6
_BYTES_PER_CHUNK = 4096

# A subpattern is tracked as a set of exact strings until the set exceeds this size.
_MAX_STRINGS = 16

# Syntax that Python's parser accepts but interprets differently from Java: some escapes, set operations and flags.
_JAVA_ONLY_SYNTAX = re.compile(r"\\[v0]|&&|\[(?:\\.|[^\]\\])*\[|\(\?[a-zA-Z-]*[uUx]")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset[Query]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset[Query]


Query = str | AllOf | AnyOf

# Matches every document. Used for patterns with no required trigram.
MATCH_ALL = AllOf(frozenset())


def _all_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(
        part
        for query in queries
        for part in (query.parts if isinstance(query, AllOf) else [query])
    )
    return next(iter(parts)) if len(parts) == 1 else AllOf(parts)


def _any_of(queries: Iterable[Query]) -> Query:
    parts = frozenset(queries)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def _to_query(known: set[str] | Query) -> Query:
    if not isinstance(known, set):
        return known
    return _any_of(
        _all_of(string[i : i + 3] for i in range(len(string) - 2)) for string in known
    )


def _analyze_element(opcode: object, operand) -> set[str] | Query:
    """Return the exact strings a parsed regex element can match or, if there are too many, a query they all satisfy."""
    match opcode:
        case syntax.LITERAL if operand < 0x80:
            return {chr(operand).lower()}
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
        case syntax.SUBPATTERN:
            return _analyze_sequence(operand[-1])
        case syntax.ATOMIC_GROUP:
            return _analyze_sequence(operand)
        case syntax.IN:
            return _analyze_alternation(
                [_analyze_element(*member) for member in operand]
            )
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in operand[1]]
            )
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = operand
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            return _to_query(_analyze_sequence(list(body) * min(min_count, 3)))
    return MATCH_ALL


def _analyze_alternation(branches: list[set[str] | Query]) -> set[str] | Query:
    if (
        all(isinstance(branch, set) for branch in branches)
        and len(strings := set().union(*branches)) <= _MAX_STRINGS
    ):
        return strings
    return _any_of(map(_to_query, branches))


def _analyze_sequence(elements: Iterable[tuple]) -> set[str] | Query:
    clauses: list[Query] = []
    strings = {""}
    for element in elements:
        analysis = _analyze_element(*element)
        if not isinstance(analysis, set):
            clauses += [_to_query(strings), analysis]
            strings = {""}
        elif len(strings) * len(analysis) <= _MAX_STRINGS:
            strings = {left + right for left in strings for right in analysis}
        else:
            clauses.append(_to_query(strings))
            strings = analysis
    return _all_of([*clauses, _to_query(strings)]) if clauses else strings


def build_trigram_query(pattern: str) -> Query:
    """Build a query over lowercase ASCII trigrams that every text matching ``pattern`` satisfies.

    Returns ``MATCH_ALL`` if no trigram is required or the pattern uses Java-specific syntax.
    """
    if _JAVA_ONLY_SYNTAX.search(pattern):
        return MATCH_ALL
    try:
        return _to_query(_analyze_sequence(regex_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _collect_trigrams(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(_collect_trigrams, query.parts))
    )


def bitmap_position_columns() -> list[Column]:
    """Return a document's ``block`` and ``bit`` columns. Collisions only produce extra candidates."""
    doc_number = coalesce(col("doc_id").cast("bigint"), xxhash64("text"))
    bit = call_function(
        "shiftleft", lit(1).cast("bigint"), pmod(doc_number, 2**_BLOCK_BITS).cast("int")
    )
    return [shiftright(doc_number, _BLOCK_BITS).alias("block"), bit.alias("bit")]


def build_trigram_index(docs_df: DataFrame) -> DataFrame:
    """Build the postings for ``docs_df``: ``trigram``, ``block`` and the ``members`` bitmap.

    Materialize the index to search the same corpus with different rules. Otherwise, Spark pushes each search's
    trigram filter down into the index plan, so only the matching postings are shuffled.
    """

    def sliding_windows(col_name: str, step: int, length: int) -> tuple[Column, Column]:
        size = F.length(col_name)
        starts = when(size >= 3, sequence(lit(1), size - 2, lit(step)))
        return explode(starts), substr(col_name, col("at"), lit(length))

    # Queries only use ASCII trigrams, and ASCII bytes can be sliced by offset without scanning from the start.
    ascii_bytes = lower(regexp_replace("text", r"[^\x00-\x7F]", "?")).cast("binary")
    chunk_starts, chunk = sliding_windows(
        "data", _BYTES_PER_CHUNK, _BYTES_PER_CHUNK + 2
    )
    trigram_starts, trigram = sliding_windows("piece", 1, 3)
    return (
        docs_df.select(*bitmap_position_columns(), ascii_bytes.alias("data"))
        .withColumn("at", chunk_starts)
        .select("block", "bit", chunk.alias("piece"))
        .withColumn("at", trigram_starts)
        .groupBy(trigram.cast("string").alias("trigram"), "block")
        .agg(bit_or("bit").alias("members"))
    )


def _evaluate_query(query: Query, postings: Column) -> Column:
    if isinstance(query, str):
        return coalesce(try_element_at(postings, lit(query)), lit(0))
    bitwise_op = "bitwiseAND" if isinstance(query, AllOf) else "bitwiseOR"
    bitmaps = (
        _evaluate_query(part, postings)
        for part in sorted(
            query.parts, key=lambda part: sorted(_collect_trigrams(part))
        )
    )
    return reduce(lambda left, right: getattr(left, bitwise_op)(right), bitmaps)


def search(index_df: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return one row per ``block`` with a hit, with a bitmap column of matching documents for each query."""
    query_trigrams = sorted(set().union(*map(_collect_trigrams, queries.values())))
    postings = map_from_entries(collect_list(struct("trigram", "members")))
    return (
        index_df.filter(col("trigram").isin(query_trigrams))
        .groupBy("block")
        .agg(postings.alias("postings"))
        .select(
            "block",
            *(
                _evaluate_query(query, col("postings")).alias(name)
                for name, query in queries.items()
            ),
        )
        .filter(reduce(operator.or_, (col(name) != 0 for name in queries)))
    )
