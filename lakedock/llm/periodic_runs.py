"""Detect and collapse periodic runs in text, such as repetition loops in generated output.

The word sequence is compressed into a grammar. Each run is fully contained in the lowest node of the derivation tree
that covers it, and crosses that node's boundary. Boundary-crossing runs are therefore computed once per nonterminal,
shifted to each occurrence of that nonterminal, and merged with the partial runs found in lower nodes.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from lakedock.llm.corpus import text_or_empty
from lakedock.llm.grammar import Grammar, factorize_pairs, build_re_pair_grammar
from lakedock.llm.words import (
    Words,
    unflatten_bytes,
    flatten_bytes,
    iter_chunks,
    sizes_to_offsets,
    concat_ranges,
)

_RESULT_SCHEMA = "doc_id bigint, n_words bigint, runs array<struct<start:bigint,length:bigint,period:bigint>>, text string"

# Candidate periods per batch. Bounds the size of the working arrays regardless of how often a word occurs in a text.
_PERIODS_AT_ONCE = 2**19


class Runs(NamedTuple):
    start: np.ndarray
    end: np.ndarray
    period: np.ndarray


class _LongestCommonExtension:
    """Index for exact longest common extension (LCE) queries, answered in one step per power of two.

    Level k assigns an id to each sequence of 2**k words (Karp, Miller and Rosenberg, 1972). A sequence that is unique
    in its text gets id 0, as do all sequences containing it, so in ordinary prose few remain after the first levels.
    """

    def __init__(self, words: np.ndarray, first: np.ndarray) -> None:
        self._levels: list[np.ndarray] = []
        positions = np.arange(len(words))
        pairs = np.repeat(np.arange(len(first) - 1), np.diff(first)), words
        while len(positions):
            pair_ids = factorize_pairs(*pairs)
            is_repeated = np.bincount(pair_ids) > 1
            ids = np.zeros(len(words) + 1, np.min_scalar_type(is_repeated.sum()))
            ids[positions] = (np.cumsum(is_repeated) * is_repeated)[pair_ids]
            size = 1 << len(self._levels)
            self._levels.append(ids)
            positions = positions[(ids[positions] > 0) & (ids[positions + size] > 0)]
            pairs = ids[positions], ids[positions + size]

    def common(
        self,
        left: np.ndarray,
        right: np.ndarray,
        limit: np.ndarray,
        backwards: bool = False,
    ) -> np.ndarray:
        """Count matching words, up to ``limit``, starting at each pair of positions (before them if ``backwards``)."""
        length = np.zeros(len(left), np.int64)
        for level, ids in reversed(list(enumerate(self._levels))):
            size = 1 << level
            active = np.flatnonzero(length + size <= limit)
            shift = -length[active] - size if backwards else length[active]
            left_ids = ids[left[active] + shift]
            length[
                active[(left_ids > 0) & (left_ids == ids[right[active] + shift])]
            ] += size
        return length


def _select_min_periods(runs: np.ndarray) -> np.ndarray:
    """Deduplicate (rule, start, end, period) columns by rule, start and end, keeping the smallest period."""
    runs = runs[:, np.lexsort(runs[::-1])]
    return runs[:, np.diff(runs[:3], prepend=-1).any(axis=0)]


def _find_crossing_runs(
    words: np.ndarray, first: np.ndarray, rules: Grammar, min_length: int
) -> np.ndarray:
    """Return the rule, start, end and period of runs that cross each rule's boundary, clipped to the rule's span.

    In such a run, the boundary word recurs one period earlier or later. Candidate periods are therefore limited to
    that word's occurrences within the rule, and each is checked by extending the match in both directions.
    """
    lce = _LongestCommonExtension(words, first)
    word_index = np.sort(words.astype(np.int64) << 32 | np.arange(len(words)))
    boundary_key = words[rules.boundary].astype(np.int64) << 32
    lower_bound = np.searchsorted(word_index, boundary_key | rules.start)
    offsets = sizes_to_offsets(
        np.searchsorted(word_index, boundary_key | rules.end) - lower_bound
    )
    results = [np.empty((4, 0), np.int64)]
    for batch_start in range(0, offsets[-1], _PERIODS_AT_ONCE):
        candidates = np.arange(
            batch_start, min(batch_start + _PERIODS_AT_ONCE, offsets[-1])
        )
        rule = np.searchsorted(offsets, candidates, "right") - 1
        occurrence = word_index[lower_bound[rule] + candidates - offsets[rule]] % 2**32
        boundary = rules.boundary[rule]
        left = np.minimum(occurrence, boundary)
        right = np.maximum(occurrence, boundary)
        start = left - lce.common(left, right, left - rules.start[rule], backwards=True)
        end = right + lce.common(left, right, rules.end[rule] - right)
        period = right - left
        is_run = (
            (period > 0)
            & (start < boundary)
            & (end - start >= np.maximum(min_length, 2 * period))
        )
        results.append(
            _select_min_periods(np.stack([rule, start, end, period])[:, is_run])
        )
    return _select_min_periods(np.concatenate(results, axis=1))


def _merge_runs(partial_runs: Runs) -> Runs:
    """Merge partial runs that share a period and overlap by at least that period, then sort by start and period."""
    start, end, period = (
        values[np.lexsort([partial_runs.start, partial_runs.period])]
        for values in partial_runs
    )
    period_offset = period << 32
    max_end = np.maximum.accumulate(period_offset + end)
    group_starts = np.flatnonzero(
        period_offset + start + period > np.append(0, max_end[:-1])
    )
    runs = Runs(
        start[group_starts],
        np.maximum.reduceat(end, group_starts),
        period[group_starts],
    )
    return Runs(*(values[np.lexsort([runs.period, runs.start])] for values in runs))


def find_runs(words: np.ndarray, first: np.ndarray, min_length: int) -> Runs:
    """Find all runs in a batch of texts, given the word ids in ``words`` and the text offsets in ``first``."""
    nodes = build_re_pair_grammar(words, first)
    nodes = nodes.select(nodes.end - nodes.start >= min_length)
    rule_offsets = np.flatnonzero(np.diff(nodes.symbol, prepend=-1, append=-2))
    rules = nodes.select(rule_offsets[:-1])
    rule, start, end, period = _find_crossing_runs(words, first, rules, min_length)

    n_occurrences = np.diff(rule_offsets)[rule]
    run_idx = np.repeat(np.arange(len(rule)), n_occurrences)
    shift = (
        nodes.start[concat_ranges(rule_offsets[rule], n_occurrences)]
        - rules.start[rule][run_idx]
    )
    return _merge_runs(
        Runs(start[run_idx] + shift, end[run_idx] + shift, period[run_idx])
    )


def _collapse_texts(texts: pa.Array, words: Words, runs: Runs) -> pa.Array:
    """Remove the words after each run's first period from ``texts``, along with their leading whitespace."""
    coverage_deltas = np.zeros(len(words) + 1, np.int32)
    np.add.at(coverage_deltas, runs.start + runs.period, 1)
    np.add.at(coverage_deltas, runs.end, -1)
    _, first, end = words.runs(np.cumsum(coverage_deltas[:-1]) > 0)
    word_ends = words.origins + np.diff(words.starts) - 1
    cut_starts = word_ends[first - 1]
    cut_ends = word_ends[end - 1]

    data, offsets = flatten_bytes(texts)
    lengths = np.diff(
        np.column_stack([cut_starts, cut_ends]).ravel(), prepend=0, append=len(data)
    )
    retained_bytes = data[np.repeat(np.arange(len(lengths)) % 2 == 0, lengths)]
    n_removed_before = sizes_to_offsets(cut_ends - cut_starts)[
        np.searchsorted(cut_ends, offsets, "right")
    ]
    return (
        unflatten_bytes(retained_bytes, offsets - n_removed_before)
        .cast(pa.binary())
        .view(pa.string())
    )


def collapse_runs(docs: DataFrame, min_length: int = 12) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``runs`` and ``text`` per row, with each run collapsed to a single period.

    A run is a maximal sequence of words that repeats every ``period`` words and has no smaller period. Its
    ``length`` is at least two periods and at least ``min_length``. Runs may overlap, and are sorted by ``start``
    (a zero-based word index), then by period. A word is removed, along with its leading whitespace, if it falls
    after the first period of any run. All other text is preserved exactly.

    A null or empty text has no words or runs and is returned as an empty string. Null ids are preserved, and
    duplicate rows each produce a result. Texts are never truncated, other columns are ignored, and empty input
    produces empty output. No shuffle is needed, and the result is independent of which texts share a grammar.
    """
    if min_length < 2:
        raise ValueError(f"A run has at least 2 words, not {min_length}")

    def collapse_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            runs = find_runs(words.symbols(), words.first, min_length)
            offsets = np.searchsorted(runs.start, words.first)
            start = runs.start - np.repeat(words.first[:-1], np.diff(offsets))
            fields = {
                "start": start,
                "length": runs.end - runs.start,
                "period": runs.period,
            }
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "n_words": words.counts,
                    "runs": pa.ListArray.from_arrays(
                        offsets, pa.record_batch(fields).to_struct_array()
                    ),
                    "text": _collapse_texts(chunk["text"], words, runs),
                }
            )

    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(collapse_batches, _RESULT_SCHEMA)
