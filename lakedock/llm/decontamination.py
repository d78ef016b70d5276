"""Detect benchmark passages in training documents with spaced seeds, using only built-in DataFrame functions.

A mask such as ``1111011`` hashes the words at its ones and skips those at its zeros. The hashes at every
benchmark position are joined with those of the corpus, and each hit is verified by comparing the surrounding words.
For every window length in use, at least one mask is guaranteed to fit between the substitutions wherever they
occur, so there are no false negatives.
"""

from __future__ import annotations

from dataclasses import dataclass
from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_remove,
    broadcast,
    coalesce,
    col,
    collect_list,
    collect_set,
    explode,
    floor,
    get,
    greatest,
    least,
    lit,
    lower,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    size,
    sort_array,
    struct,
    when,
    xxhash64,
    zip_with,
)

from lakedock.llm.corpus import (
    DOC_KEY,
    select_keyed_texts,
    text_or_empty,
    with_bloom_filter_match,
    drop_by_keys,
)
from lakedock.llm.spans import let
from lakedock.session import Scratch, materialize, materialize_with_metrics

# A word is a run of letters and digits, except in Chinese and Japanese scripts, where each character is a word.
_WORD_PATTERN = r"[\p{L}\p{N}\p{M}&&[^\u3040-\u9fff]]+|[\u3040-\u9fff]"

# Texts are split into overlapping chunks, so no row in a join holds more than this many words plus the overlap.
_WORDS_PER_CHUNK = 512

# Estimated overhead per benchmark word in the index and in its chunk, excluding the word's own bytes.
_INDEX_BYTES_PER_WORD = 96


@dataclass(frozen=True)
class SeedConfig:
    """An overlap is ``window`` aligned words with at most ``substitutions`` mismatches; ``masks`` must detect all."""

    window: int = 13
    substitutions: int = 2
    masks: tuple[str, ...] = ("1111011", "111001011")

    def __post_init__(self) -> None:
        if (missed_positions := self._missed_by(self.masks, self.window)) is not None:
            raise ValueError(
                f"The masks {self.masks} miss an overlap with substitutions at {missed_positions}"
            )

    def masks_for(self, window: int) -> tuple[str, ...]:
        """Return ``masks`` if they suffice for ``window``, else the longest contiguous mask guaranteed to match."""
        if self._missed_by(self.masks, window) is None:
            return self.masks
        return ("1" * (window // (self._allowed_in(window) + 1)),)

    def _allowed_in(self, window: int) -> int:
        return window * self.substitutions // self.window

    def _missed_by(self, masks: tuple[str, ...], window: int) -> tuple[int, ...] | None:
        placements = [
            {shift + offset for offset in _mask_offsets(mask)}
            for mask in masks
            for shift in range(window - len(mask) + 1)
        ]
        mismatch_sets = combinations(range(window), self._allowed_in(window))
        return next(
            (
                positions
                for positions in mismatch_sets
                if not any(p.isdisjoint(positions) for p in placements)
            ),
            None,
        )


def _mask_offsets(mask: str) -> list[int]:
    return [offset for offset, bit in enumerate(mask) if bit == "1"]


def _split_into_chunks(
    texts: DataFrame, keys: list[str], seeds: SeedConfig
) -> DataFrame:
    """Split texts into overlapping chunks of ``words``.

    ``origin`` is the chunk's word offset in a text of ``n_words`` words. Seeds start at positions ``first`` through
    ``last`` within the chunk.
    """
    n_words = size("words")
    chunk_start = col("begin")
    chunk_starts = when(
        n_words > 0, sequence(lit(0), n_words - 1, lit(_WORDS_PER_CHUNK))
    )
    origin = greatest(chunk_start - seeds.window, lit(0))
    return (
        texts.select(
            *keys,
            regexp_extract_all(lower("text"), lit(_WORD_PATTERN), 0).alias("words"),
        )
        .withColumn("begin", explode(chunk_starts))
        .select(
            *keys,
            n_words.alias("n_words"),
            origin.alias("origin"),
            (chunk_start - origin).alias("first"),
            (least(chunk_start + _WORDS_PER_CHUNK, n_words) - 1 - origin).alias("last"),
            F.slice("words", origin + 1, _WORDS_PER_CHUNK + 2 * seeds.window).alias(
                "words"
            ),
        )
    )


def _with_seed_hashes(chunks: DataFrame, masks: list[str]) -> DataFrame:
    """Explode to one row per position ``at`` and ``mask`` index, with ``seed`` as the hash of the selected words."""
    position = col("at")
    hashes = (
        xxhash64(
            lit(mask_index),
            *(get("words", position + offset) for offset in _mask_offsets(mask)),
        )
        for mask_index, mask in enumerate(masks)
    )
    # Referencing the words column here makes codegen evaluate the slice once per chunk instead of once per position.
    positions = sequence("first", least("last", size("words")))
    exploded = chunks.withColumn("at", explode(positions))
    return exploded.select("*", posexplode(array(*hashes)).alias("mask", "seed"))


def _trim_to_seed_context(seed_df: DataFrame, seeds: SeedConfig) -> DataFrame:
    """Trim each seed's ``words`` to those that can fall within a window containing the seed."""
    n_trimmed = greatest(col("at") - seeds.window + 1, lit(0))
    words = F.slice("words", n_trimmed + 1, col("at") - n_trimmed + seeds.window)
    return seed_df.withColumns(
        {
            "words": words,
            "at": col("at") - n_trimmed,
            "origin": col("origin") + n_trimmed,
        }
    )


def _verified_window_starts(
    doc_words: Column, item_words: Column, window: Column, seeds: SeedConfig
) -> Column:
    """Return the start offsets of the windows in two aligned word arrays that are within the substitution limit."""
    max_mismatches = floor(window * seeds.substitutions / seeds.window)
    last_start = least(size(doc_words), size(item_words)) - window

    def filter_starts(mismatches: Column) -> Column:
        return F.filter(
            sequence(lit(0), last_start),
            lambda start: size(
                array_remove(F.slice(mismatches, start + 1, window), False)
            )
            <= max_mismatches,
        )

    return when(
        last_start >= 0,
        let(zip_with(doc_words, item_words, lambda a, b: a != b), filter_starts),
    )


def _build_seed_index(
    items: DataFrame,
    masks_by_window: dict[int, tuple[str, ...]],
    masks: list[str],
    seeds: SeedConfig,
) -> DataFrame:
    """Map each ``seed`` to its ``piece`` and ``item_at``. Deduplicate equal contexts, keeping the lowest item id."""
    is_active_mask = lit(False)
    for window, window_masks in masks_by_window.items():
        is_active_mask |= (col("window") == window) & col("mask").isin(
            list(map(masks.index, window_masks))
        )
    is_in_bounds = col("at") + lit(list(map(len, masks)))[col("mask")] <= size("words")
    seed_df = _with_seed_hashes(items, masks).filter(is_active_mask & is_in_bounds)
    location = struct(
        col("item_id").isNull().alias("unnamed"),
        "item_id",
        "piece",
        col("at").alias("item_at"),
    )
    by_context = _trim_to_seed_context(
        seed_df.withColumn("place", location), seeds
    ).groupBy("seed", "window", "at", "words")
    return by_context.agg(F.min("place").alias("place")).select(
        "seed", "place.piece", "place.item_at"
    )


def _find_matching_windows(
    hits: DataFrame, max_lookback: int, seeds: SeedConfig
) -> DataFrame:
    """Return verified windows starting up to ``max_lookback`` words before a hit, with the lowest matching item id."""
    lookback = least("at", "item_at", lit(max_lookback))
    aligned = hits.select(
        *DOC_KEY,
        "item_id",
        "window",
        (col("origin") + col("at") - lookback).alias("origin"),
        F.slice("words", col("at") - lookback + 1, lookback + seeds.window).alias(
            "ours"
        ),
        F.slice(
            "item_words", col("item_at") - lookback + 1, lookback + seeds.window
        ).alias("theirs"),
    )
    verified_offsets = _verified_window_starts(
        col("ours"), col("theirs"), col("window"), seeds
    )
    start = col("origin") + col("offset")
    return (
        aligned.withColumn("offset", explode(verified_offsets))
        .groupBy(*DOC_KEY, start.alias("start"), (start + col("window")).alias("end"))
        .agg(F.min("item_id").alias("item_id"))
    )


def _merge_windows(windows: DataFrame) -> DataFrame:
    """Merge overlapping or adjacent windows within each document."""
    window_spec = Window.partitionBy(*DOC_KEY).orderBy("start", "end")
    prev_max_end = F.max("end").over(
        window_spec.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        windows.withColumn("opens", when(col("start") <= prev_max_end, 0).otherwise(1))
        .withColumn("stretch", F.sum("opens").over(window_spec))
        .groupBy(*DOC_KEY, "stretch")
        .agg(
            F.min("start").alias("start"),
            F.max("end").alias("end"),
            F.min("item_id").alias("item_id"),
        )
    )


def _find_overlaps(
    docs: DataFrame, benchmark: DataFrame, seeds: SeedConfig, max_broadcast_bytes: int
) -> DataFrame:
    """Return a materialized table with the ``DOC_KEY`` and ``overlaps`` of each contaminated document."""
    items = _split_into_chunks(
        benchmark.select("item_id", text_or_empty().alias("text")).distinct(),
        ["item_id"],
        seeds,
    )
    chunk_columns = {
        "piece": xxhash64("item_id", "origin", "words"),
        "window": least("n_words", lit(seeds.window)),
    }
    with Scratch(docs.sparkSession) as scratch:
        items, metrics = materialize_with_metrics(
            items.withColumns(chunk_columns),
            "items",
            n_bytes=F.sum(
                _INDEX_BYTES_PER_WORD * size("words")
                + octet_length(array_join("words", ""))
            ),
            windows=collect_set("window"),
        )
        masks_by_window = {
            window: seeds.masks_for(window)
            for window in metrics["windows"] or [seeds.window]
        }
        masks = sorted(
            {mask for window_masks in masks_by_window.values() for mask in window_masks}
        )
        corpus = _with_seed_hashes(
            _split_into_chunks(select_keyed_texts(docs), DOC_KEY, seeds), masks
        )
        index = _build_seed_index(items, masks_by_window, masks, seeds)
        item_chunks = items.select(
            "piece", "item_id", "window", col("words").alias("item_words")
        )
        if (metrics["n_bytes"] or 0) <= max_broadcast_bytes:
            index, item_chunks = broadcast(index), broadcast(item_chunks)
        else:
            index = materialize(index, "index")
            probed = with_bloom_filter_match(
                corpus, index, col("seed"), max(1, max_broadcast_bytes // 16)
            )
            corpus = _trim_to_seed_context(probed.filter("may_match"), seeds)
        max_lookback = max(
            window - len(mask)
            for window, window_masks in masks_by_window.items()
            for mask in window_masks
        )
        spans = _merge_windows(
            _find_matching_windows(
                corpus.join(index, "seed").join(item_chunks, "piece"),
                max_lookback,
                seeds,
            )
        )
        overlaps = sort_array(collect_list(struct("start", "end", "item_id"))).alias(
            "overlaps"
        )
        return scratch.keep(spans.groupBy(*DOC_KEY).agg(overlaps), "overlaps")


def find_contamination(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedConfig = SeedConfig(),
    max_broadcast_bytes: int = 2**27,
) -> DataFrame:
    """Return ``doc_id``, ``contaminated`` and ``overlaps`` with ``benchmark`` (``item_id``, ``text``) for each row.

    An overlap is a maximal span of overlapping or adjacent matching windows. It has ``start`` and ``end`` word
    offsets and the lowest ``item_id`` matched by any of its windows, so a phrase shared by many items is reported
    once. Words are lowercased runs of letters and digits, so punctuation and whitespace do not affect matching. An
    item shorter than the window must match in full, with proportionally fewer substitutions. This applies even to
    one-word items, so filter out items that are too short to be evidence of leakage.

    The corpus is hashed once. If the benchmark index fits in ``max_broadcast_bytes``, it is broadcast and no text is
    shuffled. Otherwise a Bloom filter of that size is broadcast, and the seeds that pass it use a shuffle join.
    Null and empty texts on either side never match, and an empty benchmark gives no overlaps. Duplicate items
    count once, and ``item_id`` may be null.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    joined = (
        select_keyed_texts(docs)
        .drop("text")
        .join(
            _find_overlaps(docs, benchmark, seeds, max_broadcast_bytes), DOC_KEY, "left"
        )
    )
    overlaps = coalesce("overlaps", array().cast(joined.schema["overlaps"].dataType))
    return joined.select(
        "doc_id",
        col("overlaps").isNotNull().alias("contaminated"),
        overlaps.alias("overlaps"),
    )


def decontaminate(
    docs: DataFrame,
    benchmark: DataFrame,
    seeds: SeedConfig = SeedConfig(),
    max_broadcast_bytes: int = 2**27,
) -> DataFrame:
    """Remove the rows of ``docs`` that ``find_contamination`` flags, leaving the rest unchanged."""
    return drop_by_keys(
        docs, _find_overlaps(docs, benchmark, seeds, max_broadcast_bytes)
    )
