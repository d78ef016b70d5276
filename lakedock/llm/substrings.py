"""Exact substring deduplication: remove long word sequences that occur earlier in the corpus.

Repeats are found by ``suffix_trees``. Three exact pruning steps keep redundant suffixes out of the trees:

1. Each window selects an anchor (minimizer), its n-gram with the lowest hash. Equal windows select equal anchors, so
   a window whose anchor is selected only once in the corpus is unique. The other windows form candidate passages.
2. Identical passages are deduplicated to the earliest, since every window in the later copies is a repeat.
3. Only the first few occurrences of a window in each chunk are kept. Otherwise, each of many near-duplicates would
   be split into suffixes at every position where any of the others differs.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, struct

from lakedock.llm.corpus import DOC_KEY, select_keyed_texts
from lakedock.llm.suffix_trees import (
    POSITION_KEY,
    get_first_occurrences,
    find_maximal_repeats,
)
from lakedock.llm.words import (
    Words,
    extend_hashes,
    flatten_bytes,
    iter_chunks,
    sizes_to_offsets,
)
from lakedock.session import Scratch, materialize

_PASSAGE_SCHEMA = "doc long, tie long, start int, n_windows int, text binary"
_OCCURRENCES_PER_CHUNK = 4


def _range_mask(
    words: Words, range_lists: pa.Array, extra_words: int = 0
) -> np.ndarray:
    """Return a mask of the words in each text's (``start``, ``n_windows``) ranges, extended by ``extra_words``."""
    ranges = pc.list_flatten(range_lists)
    text_idx = np.repeat(
        np.arange(len(range_lists)),
        pc.list_value_length(range_lists).fill_null(0).to_numpy(),
    )
    start = words.first[text_idx] + ranges.field("start").to_numpy()
    end = start + ranges.field("n_windows").to_numpy() + extra_words
    return (
        np.cumsum(
            np.bincount(start, minlength=len(words) + 1)
            - np.bincount(end, minlength=len(words) + 1)
        )[:-1]
        > 0
    )


def _collect_ranges_by_doc(ranges_df: DataFrame) -> DataFrame:
    range_list = collect_list(struct("start", "n_windows")).alias("stretches")
    return ranges_df.repartition(*DOC_KEY).groupBy(*DOC_KEY).agg(range_list)


def _sliding_argmin(hashes: np.ndarray, width: int) -> np.ndarray:
    """Return the index of the first minimum in each window of ``width`` hashes, comparing the upper 32 bits."""
    minima = (hashes >> 32 << 32) | np.arange(len(hashes), dtype=np.uint64)
    span = 1
    while span < width:
        step = min(span, width - span)
        minima = np.minimum(minima[:-step], minima[step:])
        span = span + step
    return minima.astype(np.uint32).astype(np.int64)


def _find_unique_windows(texts_df: DataFrame, window: int) -> DataFrame:
    """Return each document's window ranges (``stretches``) whose anchor is not selected by any other range."""
    anchor_size = max(1, 2 * window // 5)

    def select_anchors(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            text_idx, starts = words.windows(window)
            if not len(starts):
                continue
            word_hashes = words.hashes()
            ngram_hashes = np.zeros(len(words) - anchor_size + 1, np.uint64)
            for offset in range(anchor_size):
                ngram_hashes = extend_hashes(
                    ngram_hashes, word_hashes[offset : offset + len(ngram_hashes)]
                )
            anchor_idx = _sliding_argmin(ngram_hashes, window - anchor_size + 1)[starts]
            run_starts = np.flatnonzero(np.diff(anchor_idx, prepend=-1))
            yield pa.record_batch(
                {
                    "anchor": ngram_hashes[anchor_idx[run_starts]].view(np.int64),
                    **{
                        name: chunk[name].take(text_idx[run_starts]) for name in DOC_KEY
                    },
                    "start": (
                        starts[run_starts] - words.first[text_idx[run_starts]]
                    ).astype(np.int32),
                    "n_windows": np.diff(run_starts, append=len(starts)).astype(
                        np.int32
                    ),
                }
            )

    anchors_df = texts_df.mapInArrow(
        select_anchors, "anchor long, doc long, tie long, start int, n_windows int"
    )
    counts_df = anchors_df.groupBy("anchor").agg(
        count("*").alias("n"), *(F.max(c).alias(c) for c in anchors_df.columns[1:])
    )
    return _collect_ranges_by_doc(counts_df.filter(col("n") == 1))


def _extract_candidate_passages(
    texts_df: DataFrame, unique_df: DataFrame, window: int
) -> DataFrame:
    """Return the runs of consecutive windows not covered by ``unique_df``, with their text."""

    def extract_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            is_window_start = np.zeros(len(words), bool)
            is_window_start[words.windows(window)[1]] = True
            text_idx, first, end = words.runs(
                is_window_start & ~_range_mask(words, chunk["stretches"])
            )
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(text_idx) for name in DOC_KEY},
                    "start": (first - words.first[text_idx]).astype(np.int32),
                    "n_windows": (end - first).astype(np.int32),
                    "text": pa.array(
                        words.phrases(first, end + window - 1), pa.binary()
                    ),
                }
            )

    return texts_df.join(unique_df, DOC_KEY, "left").mapInArrow(
        extract_passages, _PASSAGE_SCHEMA
    )


def _count_earlier_occurrences(
    words: Words, starts: np.ndarray, window: int
) -> np.ndarray:
    """For each window in ``starts``, count the earlier windows with the same words."""
    codes, span = words.symbols().astype(np.int64), 1
    while span < window:
        step = min(span, window - span)
        pairs = pa.array(codes[:-step] * len(words) + codes[step:]).dictionary_encode()
        codes = pairs.indices.to_numpy().astype(np.int64)
        span = span + step
    ranks = np.empty(len(starts), np.int64)
    ranks[np.argsort(codes[starts], kind="stable")] = np.arange(len(starts))
    return ranks - sizes_to_offsets(np.bincount(codes[starts]))[codes[starts]]


def _split_frequent_windows(passages_df: DataFrame, window: int) -> DataFrame:
    """Split passages into runs of windows within and over the per-chunk occurrence limit; the latter get null ``text``."""

    def split_passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            chunk = chunk.sort_by([(name, "ascending") for name in POSITION_KEY])
            words = Words(chunk["text"])
            starts = words.windows(window)[1]
            is_over_limit = (
                _count_earlier_occurrences(words, starts, window)
                >= _OCCURRENCES_PER_CHUNK
            )
            for over_limit in (False, True):
                mask = np.zeros(len(words), bool)
                mask[starts[is_over_limit == over_limit]] = True
                passage_idx, first, end = words.runs(mask)
                texts = (
                    [None] * len(first)
                    if over_limit
                    else words.phrases(first, end + window - 1)
                )
                yield pa.record_batch(
                    {
                        **{name: chunk[name].take(passage_idx) for name in DOC_KEY},
                        "start": (
                            chunk["start"].to_numpy()[passage_idx]
                            + first
                            - words.first[passage_idx]
                        ).astype(np.int32),
                        "n_windows": (end - first).astype(np.int32),
                        "text": pa.array(texts, pa.binary()),
                    }
                )

    return passages_df.mapInArrow(split_passages, _PASSAGE_SCHEMA)


def _find_repeated_windows(
    texts_df: DataFrame, window: int, max_group: int
) -> DataFrame:
    """Return a materialized table of repeated window ranges (``stretches``), one row per document with repeats."""
    spark = texts_df.sparkSession
    with Scratch(spark) as outer_scope:
        with Scratch(spark) as inner_scope:
            unique_df = materialize(_find_unique_windows(texts_df, window), "lone")
            passages_df = inner_scope.keep(
                _extract_candidate_passages(texts_df, unique_df, window), "passages"
            )
        segments_df = materialize(
            _split_frequent_windows(get_first_occurrences(passages_df, "text"), window),
            "pieces",
        )
        duplicates_df = (
            passages_df.join(segments_df, POSITION_KEY, "left_anti")
            .unionByName(segments_df.filter("text IS NULL"))
            .drop("text")
        )
        n_windows = (col("length") - window + 1).alias("n_windows")
        repeats_df = find_maximal_repeats(
            segments_df.filter("text IS NOT NULL"), window, max_group
        ).select(*POSITION_KEY, n_windows)
        return outer_scope.keep(
            _collect_ranges_by_doc(duplicates_df.unionByName(repeats_df)), "repeats"
        )


def remove_repeated_substrings(
    docs_df: DataFrame, window: int = 20, max_group: int = 200_000
) -> DataFrame:
    """Remove every word covered by a sequence of ``window`` words that also starts at an earlier position.

    Positions are ordered by ``doc_id``, then by offset within the document. Words are split on ASCII whitespace
    and compared exactly, and all repeats are detected on the original input. Each output row has ``doc_id``, the
    remaining ``text`` with its original whitespace, ``n_words``, ``n_removed``, and ``removed``: the ``start`` and
    ``end`` word offsets of each maximal repeated range. Each task builds a subtree from about
    ``max_group * window`` words.

    Null text becomes empty, and text shorter than the window is unchanged. Null ids sort last, and different
    texts with the same id are ordered by hash. Duplicate rows do not count as repeats of each other.
    Long texts are not truncated, other columns are ignored, and empty input gives an empty result.
    """
    if window < 1:
        raise ValueError(f"window must be at least 1, not {window}")

    def remove_ranges(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words, (data, offsets) = Words(chunk["text"]), flatten_bytes(chunk["text"])
            text_idx, first, end = words.runs(
                _range_mask(words, chunk["stretches"], window - 1)
            )
            byte_starts = words.origins[first]
            byte_ends = np.minimum(
                np.append(words.origins, len(data))[end], offsets[text_idx + 1]
            )
            bounds = np.concatenate(
                [[0], np.column_stack([byte_starts, byte_ends]).ravel(), [len(data)]]
            )
            out_data = data[
                np.repeat(np.arange(len(bounds) - 1) % 2 == 0, np.diff(bounds))
            ]
            run_offsets = np.searchsorted(text_idx, np.arange(len(offsets)))
            out_offsets = (
                offsets - sizes_to_offsets(byte_ends - byte_starts)[run_offsets]
            ).astype(np.int32)
            removed = pa.StructArray.from_arrays(
                [first - words.first[text_idx], end - words.first[text_idx]],
                ["start", "end"],
            )
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"],
                    "text": pa.StringArray.from_buffers(
                        len(chunk), pa.py_buffer(out_offsets), pa.py_buffer(out_data)
                    ),
                    "n_words": words.counts,
                    "n_removed": np.diff(sizes_to_offsets(end - first)[run_offsets]),
                    "removed": pa.ListArray.from_arrays(
                        run_offsets.astype(np.int32), removed
                    ),
                }
            )

    texts_df = select_keyed_texts(docs_df).withColumn(
        "doc_id", col("doc_id").cast("bigint")
    )
    return texts_df.join(
        _find_repeated_windows(texts_df.drop("doc_id"), window, max_group),
        DOC_KEY,
        "left",
    ).mapInArrow(
        remove_ranges,
        "doc_id long, text string, n_words long, n_removed long, removed array<struct<start:long,end:long>>",
    )
