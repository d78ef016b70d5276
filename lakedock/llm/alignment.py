"""Token alignment between two tokenizers on the same texts, for cross-vocabulary distillation.

Tokenizer A is a byte-level ``tokenizers`` file and B is a SentencePiece model. Both encode the text with a leading
space. Their shared token boundaries split the tokens into *groups* that decode to the same bytes. A *link* is an A
token and a B token whose byte ranges overlap. The *count* of an id pair is the number of documents that link it.

Each task operates on Arrow arrays. It flattens the id lists, computes token end offsets as a cumulative sum within
each document, and joins the two sides on document and end offset. Every overlap ends where one of its tokens ends,
so each row of the outer join is one link, and matched rows mark group boundaries. This is the expensive step, so
materialize the result of ``align_tokens`` before passing it to ``count_links`` and ``with_link_support``. Only
per-pair counts are shuffled.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass, field
from itertools import accumulate, chain, islice, pairwise, starmap
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    inline,
    length,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftleft,
    shiftright,
    split,
    struct,
    substring_index,
)
from pyspark.sql.pandas.types import from_arrow_schema

from lakedock.llm.corpus import text_or_empty
from lakedock.llm.pieces import PieceTokenizer, default_piece_model
from lakedock.llm.tokens import (
    BatchTokenizer,
    CachedWordTokenizer,
    default_tokenizer,
    cache_per_worker,
)
from lakedock.llm.words import unflatten_bytes, flatten_bytes, iter_chunks
from lakedock.session import materialize

_ALIGNMENT_SCHEMA = pa.schema(
    dict.fromkeys(["doc_id", "n_a", "n_b", "n_groups", "n_links"], pa.int64())
    | {
        "groups": pa.string(),
        "pairs": pa.list_(pa.int64()),
        "times_linked": pa.list_(pa.int64()),
    }
)
_LINK_SCHEMA = pa.schema(
    {"doc": pa.int64(), "pair": pa.int64(), "a_ends": pa.bool_(), "b_ends": pa.bool_()}
)
_SUPPORT_COLUMNS = ("n_best", "count_sum")

# Tokens are joined in windows small enough for the hash tables to fit in the CPU cache. Links are held in memory
# for a bounded number of windows at a time, regardless of text length.
_WINDOW_BYTES, _WINDOWS_AT_ONCE = 2**17, 16

# Number of documents per pair lookup batch.
_ROWS_AT_ONCE = 512


@dataclass(frozen=True)
class TokenizerPair:
    """Local paths to a byte-level ``tokenizers`` file and a SentencePiece model."""

    a: str = field(default_factory=default_tokenizer)
    b: str = field(default_factory=default_piece_model)


class _Vocabulary:
    def __init__(self, tokenizer: CachedWordTokenizer) -> None:
        self._tokenizer = tokenizer
        self._spellings = pa.array(tokenizer.spellings(), pa.large_binary())
        self.sizes = pc.binary_length(self._spellings)

    def encode(self, texts: pa.Array) -> tuple[pa.ListArray, pa.BooleanArray]:
        """Return the token ids of each text and whether they decode back to it exactly."""
        ids, offsets = self._tokenizer.encode(texts)
        decoded, token_starts = flatten_bytes(self._spellings.take(ids))
        is_lossless = pc.equal(unflatten_bytes(decoded, token_starts[offsets]), texts)
        return pa.ListArray.from_arrays(offsets, ids.astype(np.int32)), is_lossless


class _Aligner:
    def __init__(self, tokenizer_json: str, piece_model: bytes) -> None:
        self.sides = _Vocabulary(
            BatchTokenizer(tokenizer_json, plain_text=True)
        ), _Vocabulary(PieceTokenizer(piece_model))
        n_ids = max(len(side.sizes) for side in self.sides)
        # Each id serialized with each delimiter: "," within one side of a group, "|" after side A, ";" after side B.
        self.labels = pa.array(
            (f"{token_id}{sep}" for token_id in range(n_ids) for sep in ",|;"),
            pa.large_binary(),
        )


class _Tokens(NamedTuple):
    """One tokenizer's flattened tokens. ``doc_ends`` packs the document index with the token's end offset in it."""

    ids: pa.Array
    doc_ends: pa.Array
    # Token ends and document starts as byte offsets into the concatenated texts.
    positions: pa.Array
    doc_starts: pa.Array


def _flatten_tokens(lists: pa.ListArray, vocabulary: _Vocabulary) -> _Tokens:
    ids = pc.list_flatten(lists)
    doc_indices = pc.list_parent_indices(lists)
    positions = pc.cumulative_sum(vocabulary.sizes.take(ids))
    doc_starts = pa.concat_arrays([pa.array([0]), positions]).take(lists.offsets)
    end_offsets = pc.subtract(positions, doc_starts.take(doc_indices))
    return _Tokens(ids, _pack_int64(doc_indices, end_offsets), positions, doc_starts)


def _pack_int64(high: pa.Array, low: pa.Array) -> pa.Array:
    return pc.bit_wise_or(pc.shift_left(high.cast(pa.int64()), 32), low)


class _TokenChunk:
    """The tokens of a batch of texts. The ``doc`` column is a text's index within the batch."""

    def __init__(self, aligner: _Aligner, texts: pa.Array) -> None:
        self._labels = aligner.labels
        prefixed = pc.binary_replace_slice(texts.cast(pa.large_binary()), 0, 0, " ")
        (a, a_is_lossless), (b, b_is_lossless) = (
            side.encode(prefixed) for side in aligner.sides
        )
        is_valid = pc.and_(
            pc.and_(a_is_lossless, b_is_lossless), pc.not_equal(texts, "")
        )
        index_or_null = pc.if_else(is_valid, np.arange(len(texts)), None)
        self.ids = [ids.take(index_or_null) for ids in (a, b)]
        self._a, self._b = map(_flatten_tokens, self.ids, aligner.sides)

    def links(self) -> Iterator[pa.Table]:
        """Yield links in text order. ``a_ends`` and ``b_ends`` flag which tokens end where the link does."""
        n_bytes = self._a.doc_starts[-1].as_py()
        windows = starmap(
            self._links_between, pairwise([*range(0, n_bytes, _WINDOW_BYTES), n_bytes])
        )
        while window_batch := list(islice(windows, _WINDOWS_AT_ONCE)):
            yield pa.concat_tables(window_batch)

    def _links_between(self, start: int, end: int) -> pa.Table:
        def slice_to_window(tokens: _Tokens, id_column: str) -> pa.Table:
            first, last = np.searchsorted(tokens.positions, [start + 1, end])
            return pa.table({"doc_end": tokens.doc_ends, id_column: tokens.ids})[
                first : last + 1
            ]

        a = slice_to_window(self._a, "a_id")
        b = slice_to_window(self._b, "b_id")
        joined = a.join(
            b, "doc_end", join_type="full outer", use_threads=False
        ).combine_chunks()
        doc = pc.shift_right(joined["doc_end"], 32)
        # Offsets within the window are small distinct integers, so scattering each row to its offset sorts the rows.
        offset = pc.add(
            pc.subtract(self._a.doc_starts, start + 1).take(doc),
            pc.bit_wise_and(joined["doc_end"], 2**32 - 1),
        )
        order = pc.inverse_permutation(offset, max_index=pc.max(offset).as_py())[
            : end - start
        ].drop_null()
        a_id = joined["a_id"].take(order)
        b_id = joined["b_id"].take(order)
        # Where only one side's token ends, backfill the other side with its next token to end.
        pair = _pack_int64(
            *(
                pc.fill_null_backward(ids).fill_null(side[1][-1])
                for ids, side in ((a_id, a), (b_id, b))
            )
        )
        return pa.table(
            {
                "doc": doc.take(order),
                "pair": pair,
                "a_ends": a_id.is_valid(),
                "b_ends": b_id.is_valid(),
            }
        )

    def written(self, links: pa.Table) -> pa.Array:
        """Serialize each text's groups as ``a1,a2|b1;a3|b2,b3``, given the end flags of all the chunk's ``links``."""
        a_ends_group = links["b_ends"].filter(links["a_ends"]).to_numpy()
        b_ends_group = links["a_ends"].filter(links["b_ends"]).to_numpy()
        sizes = np.column_stack(
            [
                np.diff(np.flatnonzero(flags), prepend=-1)
                for flags in (a_ends_group, b_ends_group)
            ]
        )
        is_a_token = np.repeat(np.tile([True, False], len(sizes)), sizes.ravel())
        label_ids = np.empty(len(is_a_token), np.int32)
        label_ids[np.flatnonzero(is_a_token)] = (
            3 * self._a.ids.to_numpy() + a_ends_group
        )
        label_ids[np.flatnonzero(~is_a_token)] = (
            3 * self._b.ids.to_numpy() + 2 * b_ends_group
        )
        text, label_starts = flatten_bytes(self._labels.take(label_ids))
        doc_offsets = self.ids[0].offsets.to_numpy() + self.ids[1].offsets.to_numpy()
        return (
            pc.binary_slice(unflatten_bytes(text, label_starts[doc_offsets]), 0, -1)
            .cast(pa.binary())
            .view(pa.string())
        )


def _sum_by_keys(table: pa.Table, keys: list[str], **sums: str | None) -> pa.Table:
    """Group by ``keys``. ``sums`` maps each output column to the column to sum, or to ``None`` for a row count."""
    aggregates = [
        ([], "count_all") if column is None else (column, "sum")
        for column in sums.values()
    ]
    return (
        table.group_by(keys, use_threads=False)
        .aggregate(aggregates)
        .rename_columns([*keys, *sums])
    )


def _collect_lists_by_doc(
    table: pa.Table, n_docs: int, *columns: str
) -> list[pa.ListArray]:
    """Collect each of ``columns`` into one list per document. ``table`` must be sorted by ``doc``."""
    offsets = np.searchsorted(table["doc"].to_numpy(), np.arange(n_docs + 1))
    return [
        pa.ListArray.from_arrays(offsets, table[name].combine_chunks())
        for name in columns
    ]


def _align_batch(batch: pa.RecordBatch, aligner: _Aligner) -> pa.RecordBatch:
    chunk = _TokenChunk(aligner, batch["text"])
    n_docs = len(batch)
    end_flags = []
    pair_counts = []
    n_groups = 0
    n_links = 0
    for links in chain([_LINK_SCHEMA.empty_table()], chunk.links()):
        end_flags.append(links.select(["a_ends", "b_ends"]))
        pair_counts.append(_sum_by_keys(links, ["doc", "pair"], times=None))
        n_groups += np.bincount(
            links["doc"].filter(pc.and_(*end_flags[-1].columns)), minlength=n_docs
        )
        n_links += np.bincount(links["doc"], minlength=n_docs)
    pair_counts = (
        pair_counts[-1]
        if len(pair_counts) <= 2
        else _sum_by_keys(pa.concat_tables(pair_counts), ["doc", "pair"], times="times")
    )
    counts = [
        *(np.diff(ids.offsets).astype(np.int64) for ids in chunk.ids),
        n_groups,
        n_links,
    ]
    pair_lists = _collect_lists_by_doc(
        pair_counts.sort_by("doc"), n_docs, "pair", "times"
    )
    return pa.record_batch(
        [
            batch["doc_id"],
            *counts,
            chunk.written(pa.concat_tables(end_flags)),
            *pair_lists,
        ],
        _ALIGNMENT_SCHEMA,
    )


def align_tokens(docs: DataFrame, tokenizers: TokenizerPair | None = None) -> DataFrame:
    """Return ``doc_id``, token ``groups``, links and their counts for every row of ``docs``.

    ``groups`` is a string such as ``a1,a2|b1;a3|b2,b3``, which ``explode_token_groups`` expands into rows. ``n_a``
    and ``n_b`` count the tokens, ``n_groups`` the groups and ``n_links`` the links. ``pairs`` holds the distinct
    linked id pairs, packed as ``a_id * 2**32 + b_id``, and ``times_linked`` how often each occurs in the text.

    A text that is null, empty or not encoded losslessly by both tokenizers gets zero counts and empty ``groups``.
    Special token strings are treated as plain text. Null ids are preserved, and duplicate rows count as separate
    documents. Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    paths = tokenizers or TokenizerPair()
    vocabularies = Path(paths.a).read_text(encoding="utf-8"), Path(paths.b).read_bytes()
    get_aligner = cache_per_worker(docs.sparkSession, _Aligner, *vocabularies)

    def align_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (_align_batch(chunk, get_aligner()) for chunk in iter_chunks(batches))

    texts = docs.select(col("doc_id").cast("bigint"), text_or_empty().alias("text"))
    return texts.mapInArrow(align_partition, from_arrow_schema(_ALIGNMENT_SCHEMA))


def count_links(aligned: DataFrame) -> DataFrame:
    """Return a materialized table of all linked id pairs: ``a_id``, ``b_id``, ``n_docs`` and ``is_best``.

    ``is_best`` marks the pair with the highest document count for each ``a_id``, including all ties.
    """

    def count_pairs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _sum_by_keys(
                pa.table({"pair": pc.list_flatten(batch["pairs"])}),
                ["pair"],
                n_docs=None,
            ).to_batches()

    partial_counts = aligned.select("pairs").mapInArrow(
        count_pairs, "pair bigint, n_docs bigint"
    )
    id_columns = shiftright("pair", 32).cast("int").alias("a_id"), (
        col("pair") % 2**32
    ).cast("int").alias("b_id")
    counts = partial_counts.groupBy(*id_columns).agg(F.sum("n_docs").alias("n_docs"))
    # Each window partition is bounded by the size of B's vocabulary, regardless of corpus size.
    is_best = col("n_docs") == F.max("n_docs").over(Window.partitionBy("a_id"))
    return materialize(counts.withColumn("is_best", is_best), "links")


def _broadcast_count_threshold(counts: DataFrame, max_pairs: int) -> int:
    """Return the smallest power of two such that at most ``max_pairs`` counts are at or above it."""
    histogram = sorted(
        counts.groupBy(length(F.bin("n_docs"))).count().collect(), reverse=True
    )
    running_totals = accumulate(n_pairs for _, n_pairs in histogram)
    return next(
        (
            2**n_bits
            for (n_bits, _), n_pairs in zip(histogram, running_totals)
            if n_pairs > max_pairs
        ),
        1,
    )


def _add_known_pair_support(
    batch: pa.RecordBatch, lookup: dict[str, np.ndarray]
) -> pa.RecordBatch:
    """Sum the weights of pairs found in the sorted ``lookup``, leaving only the unmatched pairs in each row."""
    pairs, times = (pc.list_flatten(batch[name]) for name in ("pairs", "times_linked"))
    encoded = pairs.dictionary_encode()
    left, right = (
        np.searchsorted(lookup["pair"], encoded.dictionary, side)
        for side in ("left", "right")
    )
    match_indices = pa.array(left, mask=left == right).take(encoded.indices)
    weights = {
        name: pc.multiply(pc.take(lookup[name], match_indices), times)
        for name in _SUPPORT_COLUMNS
    }
    links = pa.table(
        {
            "doc": pc.list_parent_indices(batch["pairs"]),
            "pair": pairs,
            "times": times,
            **weights,
        }
    )

    sums = _sum_by_keys(links, ["doc"], **{name: name for name in _SUPPORT_COLUMNS})
    sums = sums.take(pc.index_in(np.arange(len(batch)), sums["doc"]))
    unmatched = _collect_lists_by_doc(
        links.filter(match_indices.is_null()), len(batch), "pair", "times"
    )
    support = [sums[name].fill_null(0).combine_chunks() for name in _SUPPORT_COLUMNS]
    return pa.record_batch(
        [batch["own"], *unmatched, *support], [*batch.column_names, *_SUPPORT_COLUMNS]
    )


def _add_rare_link_support(support_df: DataFrame, weights: DataFrame) -> DataFrame:
    """Add support for pairs missing from the broadcast lookup. They occur in few documents, so none skews the join."""
    support_df = materialize(
        support_df.withColumn("row", monotonically_increasing_id()), "supported"
    )
    links = arrays_zip(col("pairs").alias("pair"), "times_linked")
    rare = support_df.select("row", inline(links)).join(weights, "pair").groupBy("row")
    rare = rare.agg(
        *(
            F.sum(col("times_linked") * col(name)).alias(f"rare_{name}")
            for name in _SUPPORT_COLUMNS
        )
    )
    totals = {
        name: col(name) + coalesce(f"rare_{name}", lit(0)) for name in _SUPPORT_COLUMNS
    }
    return support_df.join(rare, "row", "left").withColumns(totals)


def with_link_support(
    aligned: DataFrame, counts: DataFrame, max_broadcast_pairs: int = 1_500_000
) -> DataFrame:
    """Replace the pair columns of the ``align_tokens`` output with support metrics based on ``count_links``.

    ``n_best`` counts the links whose pair has ``is_best`` set, and ``count_sum`` sums the links' ``n_docs``.
    ``counts`` may come from another corpus; missing pairs count as 0. Up to ``max_broadcast_pairs`` of the most
    frequent pairs (24 bytes each) are broadcast. The rest use a shuffle join, so the limit does not affect results.
    """
    pair = shiftleft(col("a_id").cast("bigint"), 32) + col("b_id")
    weights = counts.select(pair, col("is_best").cast("bigint"), "n_docs").toDF(
        "pair", *_SUPPORT_COLUMNS
    )
    threshold = _broadcast_count_threshold(counts, max_broadcast_pairs)
    frequent = weights.where(col("count_sum") >= threshold).toArrow().sort_by("pair")
    lookup = aligned.sparkSession.sparkContext.broadcast(
        {name: frequent[name].to_numpy() for name in weights.columns}
    )

    def add_support(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, len(batch), _ROWS_AT_ONCE):
                yield _add_known_pair_support(
                    batch.slice(start, _ROWS_AT_ONCE), lookup.value
                )

    df = aligned.select(
        struct("*").dropFields("pairs", "times_linked").alias("own"),
        "pairs",
        "times_linked",
    )
    support_df = df.mapInArrow(
        add_support,
        df.withColumns(
            dict.fromkeys(_SUPPORT_COLUMNS, lit(None).cast("bigint"))
        ).schema,
    )
    return (
        _add_rare_link_support(support_df, weights) if threshold > 1 else support_df
    ).select("own.*", *_SUPPORT_COLUMNS)


def explode_token_groups(aligned: DataFrame) -> DataFrame:
    """Explode the ``align_tokens`` output to one row per group: ``doc_id``, ``position``, ``a_ids`` and ``b_ids``."""
    groups = aligned.select(
        "doc_id", posexplode(split("groups", ";")).alias("position", "group")
    )
    a_ids, b_ids = (
        split(substring_index("group", "|", side), ",").cast("array<int>")
        for side in (1, -1)
    )
    return groups.where(col("group") != "").select(
        "doc_id", "position", a_ids.alias("a_ids"), b_ids.alias("b_ids")
    )
