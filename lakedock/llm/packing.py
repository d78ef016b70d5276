"""Pack documents into training sequences using power-of-two decomposition (Pouransari et al., 2024).

Each document is split by the binary representation of its length: 4,500 tokens yield sequences of 2,048, 2,048,
256, 128, 16 and 4 tokens. Sequences of equal length form a bucket from which batches are sampled.
No tokens are padded or dropped, and no sequence crosses a document boundary.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import bit_count, col, pmod, row_number, xxhash64

from lakedock.llm.corpus import text_or_empty
from lakedock.llm.tokens import ID, BatchTokenizer, default_tokenizer, cache_per_worker
from lakedock.llm.words import unflatten_bytes, iter_chunks, sizes_to_offsets
from lakedock.sources.sinks import Layout, write_parquet

_PIECE_SCHEMA = (
    "doc_id bigint, start bigint, length bigint, doc_tokens bigint, ids binary"
)

_BYTES_PER_SHARD = 2**28
_MIN_SHARDS, _MAX_SHARDS = 2**10, 2**22


def _decompose_lengths(
    n_tokens: np.ndarray, max_length: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the document index and length of each sequence, longest first within each document."""
    bucket_lengths = max_length >> np.arange(max_length.bit_length())
    counts = (n_tokens[:, None] // bucket_lengths) % 2
    counts[:, 0] = n_tokens // max_length
    doc_idx, bucket_idx = np.divmod(
        np.repeat(np.arange(counts.size), counts.ravel()), len(bucket_lengths)
    )
    return doc_idx, bucket_lengths[bucket_idx]


def _tokenize_and_split(
    docs: DataFrame, tokenizer_json: str, max_length: int, eos_id: int
) -> DataFrame:
    get_tokenizer = cache_per_worker(docs.sparkSession, BatchTokenizer, tokenizer_json)

    def split_documents(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            ids, offsets = get_tokenizer().encode(chunk["text"])
            ids = np.insert(ids, offsets[1:], eos_id)
            n_tokens = np.diff(offsets) + 1
            doc_idx, lengths = _decompose_lengths(n_tokens, max_length)
            sequence_offsets = sizes_to_offsets(lengths)
            yield pa.record_batch(
                {
                    "doc_id": chunk["doc_id"].take(doc_idx),
                    "start": sequence_offsets[:-1]
                    - sizes_to_offsets(n_tokens)[doc_idx],
                    "length": lengths,
                    "doc_tokens": n_tokens[doc_idx],
                    "ids": unflatten_bytes(ids, sequence_offsets * ID.itemsize).cast(
                        pa.binary()
                    ),
                }
            )

    return docs.select(
        col("doc_id").cast("bigint"), text_or_empty().alias("text")
    ).mapInArrow(split_documents, _PIECE_SCHEMA)


def _estimate_num_shards(docs: DataFrame) -> int:
    """Return a power-of-two shard count based on the optimizer's estimate of the input size in bytes."""
    n_bytes = int(docs._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())
    return min(
        max(1 << (n_bytes // _BYTES_PER_SHARD).bit_length(), _MIN_SHARDS), _MAX_SHARDS
    )


def pack(
    docs: DataFrame,
    tokenizer_path: str | None = None,
    max_length: int = 2048,
    eos_id: int = 1,
    n_shards: int | None = None,
    keep_of_ids: Callable[[Column], Column] = lambda ids: ids,
) -> DataFrame:
    """Split each row of ``docs`` into token sequences whose lengths are powers of two up to ``max_length``.

    Each document is tokenized with the local ``tokenizers`` file at ``tokenizer_path``, and ``eos_id`` is appended.
    Each sequence has ``doc_id``, ``start`` (its token offset in the document), ``length``, ``doc_tokens`` and
    ``ids`` (little-endian unsigned 32-bit integers). Callers that need only a value derived from the ids, such as a
    checksum, can pass ``keep_of_ids`` to transform them before the shuffle.

    Each bucket is hash-partitioned into ``n_shards`` to avoid skew from the full-length bucket, which holds most
    tokens. By default the shard count scales with the input size. ``position`` is the zero-based index within a
    ``length`` and ``shard`` in pseudo-random order, so consecutive sequences form a batch. ``sequence_id`` is
    unique. None of these depend on the input partitioning.

    Null or empty text yields the single token ``eos_id``. Duplicate rows are all packed, and null ids are preserved.
    Text is never truncated, other columns are ignored, and empty input produces an empty result.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError(f"max_length must be a power of two, not {max_length}")
    tokenizer_json = Path(tokenizer_path or default_tokenizer()).read_text(
        encoding="utf-8"
    )
    n_shards = n_shards or _estimate_num_shards(docs)
    sequences = _tokenize_and_split(docs, tokenizer_json, max_length, eos_id)
    hashed = sequences.withColumns(
        {"draw": xxhash64("doc_id", "start", "ids"), "ids": keep_of_ids(col("ids"))}
    )
    shard_window = Window.partitionBy("length", "shard").orderBy(
        "draw", "doc_id", "start", "doc_tokens"
    )
    bucket = bit_count(col("length") - 1)
    sequence_id = (
        col("position") * n_shards + col("shard")
    ) * max_length.bit_length() + bucket
    return (
        hashed.withColumn("shard", pmod("draw", n_shards))
        .withColumn("position", row_number().over(shard_window).cast("bigint") - 1)
        .select(
            sequence_id.alias("sequence_id"),
            "length",
            "shard",
            "position",
            "doc_id",
            "start",
            "doc_tokens",
            "ids",
        )
    )


def write_buckets(sequences: DataFrame, path: str) -> int:
    """Write packed ``sequences`` as Parquet partitioned by ``length``, and return the row count."""
    return write_parquet(sequences, path, Layout(folders=["length"]))
