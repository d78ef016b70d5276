"""Find maximal repeats in word sequences using a partitioned suffix tree (Mansour et al., VLDB 2011).

A maximal repeat can only start at a *left-diverse* window: one whose occurrences are not all preceded by the same
word. The tree holds only the suffixes that start there, each truncated at the last window before the next such start.
Each repeat is therefore compared once rather than once per word, and a repeat that contains the start of another is
reported as consecutive segments.

Suffixes are partitioned by prefix into groups that fit in a task's memory. A prefix starts as one window and is
extended while its partition holds too many words. These oversized prefixes form the top of the tree and stay in a
table; each group's subtree is built to full depth by one task. An internal node at least one window deep is a repeat
of that length, and its leaves are the occurrences. Subtrees compare words; all earlier stages compare 64-bit hashes.

A passage has the ``DOC_KEY`` columns, its ``start`` word offset in the document, and a ``text`` of at least one window.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    lit,
    max_by,
    pmod,
    struct,
    when,
)

from lakedock.llm.corpus import DOC_KEY, compute_num_groups, with_bloom_filter_match
from lakedock.llm.words import (
    Words,
    unflatten_bytes,
    extend_hashes,
    iter_chunks,
    sizes_to_offsets,
    concat_ranges,
)
from lakedock.session import materialize, materialize_with_metrics

POSITION_KEY = [*DOC_KEY, "start"]

_POSITION_SCHEMA = "doc long, tie long, start int"
_SUFFIXES_PER_BATCH = 50_000
_MIN_PARTITION_WORDS = 1000

# The Bloom filter of left-diverse windows is broadcast, so cap its size (in 64-bit cells).
_MAX_FILTER_CELLS = 1_000_000


def get_first_occurrences(df: DataFrame, *key_cols: str) -> DataFrame:
    """Return the earliest ``POSITION_KEY`` per ``key_cols`` value. Duplicates are combined map-side before the shuffle."""
    return (
        df.groupBy(*key_cols)
        .agg(F.min(struct(*POSITION_KEY)).alias("first"))
        .select(*key_cols, "first.*")
    )


def _hash_windows(word_hashes: np.ndarray, window: int) -> np.ndarray:
    """Hash each sliding window of ``window`` words."""
    hashes, span = word_hashes, 1
    while span < window:
        step = min(span, window - span)
        hashes = extend_hashes(hashes[:-step], hashes[step:])
        span = span + step
    return hashes.view(np.int64)


def _explode_windows(passages_df: DataFrame, window: int) -> DataFrame:
    """Return one row per window: passage key, ``offset``, window hash (``root``) and previous word's hash (``before``)."""

    def emit_windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            (passage_idx, starts), word_hashes = words.windows(window), words.hashes()
            offset = starts - words.first[passage_idx]
            yield pa.record_batch(
                {
                    **{name: chunk[name].take(passage_idx) for name in POSITION_KEY},
                    "offset": offset.astype(np.int32),
                    "root": _hash_windows(word_hashes, window)[starts],
                    "before": np.where(
                        offset > 0, word_hashes.view(np.int64)[starts - 1], 0
                    ),
                }
            )

    return passages_df.mapInArrow(
        emit_windows, f"{_POSITION_SCHEMA}, offset int, root long, before long"
    )


def _find_inner_suffix_starts(passages_df: DataFrame, window: int) -> DataFrame:
    """Return the nonzero ``offsets`` of left-diverse windows, one row per passage that has any."""
    windows_df = _explode_windows(passages_df, window)
    nodes_df = windows_df.groupBy("root").agg(
        (F.min("before") != F.max("before")).alias("opens")
    )
    roots_df, metrics = materialize_with_metrics(
        nodes_df.filter("opens").select("root"), "roots", n=count("*")
    )
    probed_df = with_bloom_filter_match(
        windows_df.filter("offset > 0"),
        roots_df,
        col("root"),
        min(metrics["n"] + 1, _MAX_FILTER_CELLS),
    )
    starts_df = probed_df.filter("may_match").join(roots_df, "root", "left_semi")
    return materialize(
        starts_df.groupBy(*POSITION_KEY).agg(collect_list("offset").alias("offsets")),
        "openings",
    )


def _build_suffixes(passages_df: DataFrame, window: int) -> DataFrame:
    """Return the tree's leaves: ``POSITION_KEY``, the first window's hash (``root``), ``n_words`` and ``text``."""

    def emit_suffixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            n_inner = pc.list_value_length(chunk["offsets"]).fill_null(0).to_numpy()
            inner_starts = (
                np.repeat(words.first[:-1], n_inner)
                + pc.list_flatten(chunk["offsets"]).to_numpy()
            )
            first = np.sort(np.concatenate([words.first[:-1], inner_starts]))
            passage_idx = np.repeat(np.arange(len(chunk)), n_inner + 1)
            end = np.minimum(
                np.append(first[1:], len(words)) + window - 1,
                words.first[passage_idx + 1],
            )
            start = (
                chunk["start"].to_numpy()[passage_idx]
                + first
                - words.first[passage_idx]
            ).astype(np.int32)
            root_hashes = _hash_windows(words.hashes(), window)[first]
            for offset in range(0, len(first), _SUFFIXES_PER_BATCH):
                batch_slice = slice(offset, offset + _SUFFIXES_PER_BATCH)
                yield pa.record_batch(
                    {
                        **{
                            name: chunk[name].take(passage_idx[batch_slice])
                            for name in DOC_KEY
                        },
                        "start": start[batch_slice],
                        "root": root_hashes[batch_slice],
                        "n_words": (end[batch_slice] - first[batch_slice]).astype(
                            np.int32
                        ),
                        "text": pa.array(
                            words.phrases(first[batch_slice], end[batch_slice]),
                            pa.binary(),
                        ),
                    }
                )

    with_offsets_df = passages_df.join(
        _find_inner_suffix_starts(passages_df, window), POSITION_KEY, "left"
    )
    return with_offsets_df.mapInArrow(
        emit_suffixes, f"{_POSITION_SCHEMA}, root long, n_words int, text binary"
    )


def _hash_prefixes(suffixes_df: DataFrame, window: int) -> DataFrame:
    """For each suffix and ``depth`` >= ``window``, hash that ``prefix`` and its one-word extension (``longer``)."""

    def emit_prefixes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            words = Words(chunk["text"])
            suffix_idx, starts = words.windows(window)
            extra_words = starts - words.first[suffix_idx]
            hash_sums = np.cumsum(
                extend_hashes(
                    extend_hashes(
                        words.hashes()[starts + window - 1],
                        extra_words.astype(np.uint64),
                    ),
                    0,
                )
            )
            prefix_hashes = (
                hash_sums - hash_sums[np.arange(len(hash_sums)) - extra_words]
            ).view(np.int64) + chunk["root"].to_numpy()[suffix_idx]
            yield pa.record_batch(
                {
                    **{
                        name: chunk[name].take(suffix_idx)
                        for name in (*POSITION_KEY, "root", "n_words")
                    },
                    "depth": (window + extra_words).astype(np.int32),
                    "prefix": prefix_hashes,
                    "longer": pa.array(
                        np.roll(prefix_hashes, -1),
                        mask=window + extra_words == words.counts[suffix_idx],
                    ),
                }
            )

    schema = f"{_POSITION_SCHEMA}, root long, n_words int, depth int, prefix long, longer long"
    return suffixes_df.mapInArrow(emit_prefixes, schema)


def _is_oversized(crowd: int) -> Column:
    return ((count("*") > 1) & (F.sum("n_words") > crowd)).alias("crowded")


def _partition_by_prefix(suffixes_df: DataFrame, window: int, crowd: int) -> DataFrame:
    """Assign each suffix the shortest ``prefix`` whose partition has at most ``crowd`` words or no other suffix.

    ``prefix`` is null if the suffix ends before reaching such a prefix. ``length`` is the depth of the longest
    oversized prefix that the suffix shares with an earlier suffix, or 0.
    """
    oversized_roots_df = (
        suffixes_df.groupBy("root")
        .agg(_is_oversized(crowd))
        .filter("crowded")
        .select("root")
    )
    oversized_roots_df, metrics = materialize_with_metrics(
        oversized_roots_df, "crowded", n=count("*")
    )
    unsplit_cols = [
        *POSITION_KEY,
        "text",
        col("root").alias("prefix"),
        lit(0).alias("length"),
    ]
    if not metrics["n"]:
        return suffixes_df.select(unsplit_cols)

    skewed_df = suffixes_df.join(oversized_roots_df, "root", "left_semi")
    node_key = ["root", "depth", "prefix"]
    prefixes_df = _hash_prefixes(skewed_df, window)
    position = struct(*POSITION_KEY)
    top_nodes_df = (
        prefixes_df.groupBy(node_key)
        .agg(_is_oversized(crowd), F.min(position).alias("first"))
        .filter("crowded")
    )
    shared_depth = F.max(when(position != col("first"), col("depth")).otherwise(0))
    paths_df = prefixes_df.join(materialize(top_nodes_df, "top"), node_key).groupBy(
        *POSITION_KEY
    )
    paths_df = materialize(
        paths_df.agg(
            max_by("longer", "depth").alias("prefix"), shared_depth.alias("length")
        ),
        "paths",
    )
    split_df = skewed_df.select(*POSITION_KEY, "text").join(
        paths_df.filter("prefix IS NOT NULL"), POSITION_KEY
    )
    unsplit_df = suffixes_df.join(oversized_roots_df, "root", "left_anti").select(
        unsplit_cols
    )
    return unsplit_df.unionByName(split_df).unionByName(
        paths_df.filter("prefix IS NULL"), allowMissingColumns=True
    )


def _compute_lcp_array(words: Words, order: np.ndarray) -> np.ndarray:
    """Return the longest common prefix (LCP) length, in words, of each text in ``order`` and the next; 0 for the last."""
    symbols = words.symbols()
    left = order[:-1]
    right = order[1:]
    max_lcp = np.minimum(words.counts[left], words.counts[right])
    is_mismatch = (
        symbols[concat_ranges(words.first[left], max_lcp)]
        != symbols[concat_ranges(words.first[right], max_lcp)]
    )
    mismatches = np.append(np.flatnonzero(is_mismatch), len(is_mismatch))
    pair_starts = sizes_to_offsets(max_lcp)[:-1]
    return np.append(
        np.minimum(
            mismatches[np.searchsorted(mismatches, pair_starts)] - pair_starts, max_lcp
        ),
        0,
    )


def longest_earlier_matches(suffixes: pa.Array) -> np.ndarray:
    """Return the length, in words, of the longest prefix that each suffix shares with an earlier one.

    Traverses the suffix tree bottom-up using the sorted suffixes and their LCP array (Kasai et al., CPM 2001).
    When two branches merge, the node's depth is the match length for the later of their earliest leaves.
    """
    words = Words(suffixes)
    order = (
        pc.sort_indices(unflatten_bytes(words.text, words.starts[words.first]))
        .to_numpy()
        .astype(np.int64)
    )
    lengths, stack = [0] * len(order), []
    for earliest, next_depth in zip(
        order.tolist(), _compute_lcp_array(words, order).tolist()
    ):
        while stack and stack[-1][0] >= next_depth:
            depth, other = stack.pop()
            earliest, later = (
                (earliest, other) if earliest < other else (other, earliest)
            )
            lengths[later] = depth
        stack.append((next_depth, earliest))
    return np.array(lengths, np.int32)


def find_maximal_repeats(
    passages_df: DataFrame, window: int, max_group: int
) -> DataFrame:
    """Return the ``POSITION_KEY`` and ``length`` of each repeat of at least ``window`` words.

    ``passages_df`` should be materialized. First occurrences are excluded, and each window that also occurs earlier
    lies in exactly one returned repeat. A group holds up to about ``max_group * window`` words. The result reads
    from intermediate tables.
    """

    def find_group_repeats(group: pa.Table) -> pa.Table:
        group = group.sort_by([(name, "ascending") for name in POSITION_KEY])
        lengths = np.maximum(
            longest_earlier_matches(group["text"].combine_chunks()),
            group["length"].to_numpy(),
        )
        return group.select(POSITION_KEY).append_column("length", pa.array(lengths))

    suffixes_df, metrics = materialize_with_metrics(
        _build_suffixes(passages_df, window), "suffixes", n_words=F.sum("n_words")
    )
    n_words = metrics["n_words"] or 0
    n_groups = compute_num_groups(
        passages_df.sparkSession, 2 * n_words, max_group * window
    )
    leaves_df = _partition_by_prefix(
        suffixes_df,
        window,
        max(n_words // n_groups, min(_MIN_PARTITION_WORDS, max_group // 2) * window),
    )
    groups_df = (
        leaves_df.filter("prefix IS NOT NULL")
        .select(pmod("prefix", n_groups).alias("group"), "*")
        .drop("prefix")
    )
    subtree_matches_df = groups_df.groupBy("group").applyInArrow(
        find_group_repeats, f"{_POSITION_SCHEMA}, length int"
    )
    return subtree_matches_df.unionByName(
        leaves_df.filter("prefix IS NULL").select(*POSITION_KEY, "length")
    ).filter(col("length") >= window)
