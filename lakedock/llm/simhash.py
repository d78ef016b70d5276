"""Near-duplicate detection with SimHash (Charikar, 2002): similar texts get fingerprints that differ in few bits.

Fingerprints are deduplicated first, so exact copies add no matching work. ``hamming_trie`` links the distinct
fingerprints, and the connected components of the resulting graph are the near-duplicate groups.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import repeat

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, struct

from lakedock.llm.corpus import DOC_KEY, select_keyed_texts, drop_by_keys
from lakedock.llm.hamming_trie import find_hamming_links
from lakedock.llm.words import Words, iter_chunks, concat_ranges
from lakedock.operators.components import connected_components
from lakedock.session import Scratch, materialize

_XXHASH_SEED = 42
_BYTE_TO_BITS = np.unpackbits(
    np.arange(256, dtype=np.uint8)[:, None], axis=1, bitorder="little"
).astype(float)


def _compute_simhashes(texts: pa.Array, shingle_words: int) -> np.ndarray:
    words = Words(pc.ascii_lower(texts))
    n_shingles = np.minimum(
        np.maximum(words.counts - shingle_words + 1, 1), words.counts
    )
    text_ids = np.repeat(np.arange(len(texts)), n_shingles)
    starts = concat_ranges(words.first[:-1], n_shingles)
    shingles = words.phrases(
        starts, np.minimum(starts + shingle_words, words.first[text_ids + 1])
    )
    hashes = np.fromiter(
        map(xxhash.xxh64_intdigest, shingles, repeat(_XXHASH_SEED)),
        "<u8",
        len(shingles),
    )

    # Count set bits eight positions at a time, using a per-text histogram of each hash byte.
    bit_counts = [
        np.bincount(text_ids * 256 + byte, minlength=len(texts) * 256).reshape(-1, 256)
        @ _BYTE_TO_BITS
        for byte in hashes.view(np.uint8).reshape(-1, 8).T
    ]
    return (
        np.packbits(
            2 * np.hstack(bit_counts) > n_shingles[:, None], axis=1, bitorder="little"
        )
        .view("<i8")
        .ravel()
    )


def _compute_fingerprints(docs: DataFrame, shingle_words: int) -> DataFrame:
    """Return ``doc_id``, the ``DOC_KEY`` columns and ``fingerprint`` for each document."""
    if shingle_words < 1:
        raise ValueError(f"shingle_words must be at least 1, not {shingle_words}")

    def add_fingerprints(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for chunk in iter_chunks(batches):
            yield chunk.drop_columns("text").append_column(
                "fingerprint", _compute_simhashes(chunk["text"], shingle_words)
            )

    texts_df = select_keyed_texts(docs).withColumn(
        "doc_id", col("doc_id").cast("bigint")
    )
    return texts_df.mapInArrow(
        add_fingerprints, "doc_id long, doc long, tie long, fingerprint long"
    )


def _cluster_fingerprints(fingerprints_df: DataFrame, max_distance: int) -> DataFrame:
    """Map each distinct ``fingerprint`` to a ``leader``: the ``DOC_KEY`` and ``doc_id`` of its group's first document."""
    with Scratch(fingerprints_df.sparkSession) as scratch:
        first_doc = F.min(struct(*DOC_KEY, "doc_id")).alias("first")
        distinct_df = materialize(
            fingerprints_df.groupBy("fingerprint").agg(first_doc), "classes"
        )
        components_df = connected_components(
            find_hamming_links(distinct_df, max_distance)
        )
        components_df = materialize(
            distinct_df.join(
                components_df.withColumnRenamed("node", "fingerprint"), "fingerprint"
            ),
            "linked",
        )
        leaders_df = materialize(
            components_df.groupBy("component").agg(F.min("first").alias("leader")),
            "leaders",
        )
        assignments_df = materialize(
            components_df.join(leaders_df, "component").select("fingerprint", "leader"),
            "led",
        )
        groups_df = distinct_df.join(assignments_df, "fingerprint", "left")
        return scratch.keep(
            groups_df.select(
                "fingerprint", coalesce("leader", "first").alias("leader")
            ),
            "groups",
        )


def find_near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Return ``doc_id``, ``fingerprint`` and ``component_id`` (the smallest id in the connected component) per row.

    A-Z are lowercased, and each shingle of ``shingle_words`` words is hashed with XXH64; a shorter text is a single
    shingle. A fingerprint bit is 1 if it is set in more than half of the hashes, so a tie gives 0. Documents are
    linked if the Hamming distance between their fingerprints is at most ``max_distance``. Null and empty texts have
    fingerprint 0 and are linked like any other. ``component_id`` is null only if all ids in the group are null.
    Texts are never truncated, other columns are ignored, and empty input gives an empty result.
    """
    fingerprints_df = materialize(
        _compute_fingerprints(docs, shingle_words), "fingerprints"
    )
    # Both join sides are materialized, so AQE can split partitions skewed by a heavily duplicated fingerprint.
    grouped_df = fingerprints_df.join(
        _cluster_fingerprints(fingerprints_df, max_distance), "fingerprint"
    )
    return grouped_df.select(
        "doc_id", "fingerprint", col("leader.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame, shingle_words: int = 4, max_distance: int = 4
) -> DataFrame:
    """Deduplicate ``docs``, keeping the smallest-id row of each ``find_near_duplicate_groups`` group unchanged."""
    with Scratch(docs.sparkSession) as scratch:
        fingerprints_df = materialize(
            _compute_fingerprints(docs, shingle_words), "fingerprints"
        )
        is_leader = (struct(*DOC_KEY) == col("leader").dropFields("doc_id")).alias(
            "leads"
        )
        keys_df = (
            fingerprints_df.join(
                _cluster_fingerprints(fingerprints_df, max_distance), "fingerprint"
            )
            .groupBy(*DOC_KEY, is_leader)
            .count()
        )
        keys_df = scratch.keep(
            keys_df.filter(~col("leads") | (col("count") > 1)), "surplus"
        )
    return drop_by_keys(docs, keys_df.filter(~col("leads")), keys_df.filter("leads"))
