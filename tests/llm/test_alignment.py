import random
from bisect import bisect_left
from collections import Counter, defaultdict
from functools import cache
from itertools import accumulate, count
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from lakedock.llm.alignment import (
    TokenizerPair,
    align_tokens,
    count_links,
    explode_token_groups,
    with_link_support,
)
from lakedock.llm.pieces import PieceTokenizer
from lakedock.llm.queries import token_alignments
from lakedock.session import materialize
from tests.llm import plain
from tests.llm.support import documents, create_edge_case_documents
from tests.support import bag

TEXT_FRAGMENTS = [
    *"ab Z  \n\t\r.,'!-09é×😀天  ́\x00�",
    *("'ll", " the", "tion", "    ", "<|endoftext|>", "<s>", "</s>", "<unk>", "<0x41>"),
]


@cache
def tokenizers():
    tokenizer_a = Tokenizer.from_file(TokenizerPair().a)
    tokenizer_a.encode_special_tokens = True
    printable_bytes = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    extra_code_points = count(0x100)
    char_to_byte = {
        chr(byte if byte in printable_bytes else next(extra_code_points)): byte
        for byte in range(256)
    }
    return (
        tokenizer_a,
        char_to_byte,
        SentencePieceProcessor(model_file=TokenizerPair().b),
    )


def reference_tokenize(text):
    """Return each tokenizer's token IDs and end byte offsets, using the upstream libraries directly."""
    tokenizer_a, char_to_byte, tokenizer_b = tokenizers()
    encoded = tokenizer_a.encode(f" {text}", add_special_tokens=False)
    b_ids = tokenizer_b.encode(text or "")
    a_bytes = [bytes(map(char_to_byte.get, token)) for token in encoded.tokens]
    pieces = zip(tokenizer_b.id_to_piece(b_ids), tokenizer_b.is_byte(b_ids))
    b_bytes = [
        bytes.fromhex(piece[3:5]) if is_byte else piece.replace("▁", " ").encode()
        for piece, is_byte in pieces
    ]
    if not text or not b"".join(a_bytes) == b"".join(b_bytes) == f" {text}".encode():
        return ([], []), ([], [])
    return (encoded.ids, list(accumulate(map(len, a_bytes)))), (
        b_ids,
        list(accumulate(map(len, b_bytes))),
    )


def reference_alignments(rows):
    """Return the expected alignments for (doc_id, text) rows, computing links byte by byte."""
    aligned = []
    for doc_id, text, *_ in rows:
        (a_ids, a_ends), (b_ids, b_ends) = tokenizations = reference_tokenize(text)
        boundaries = sorted(set(a_ends) & set(b_ends))
        groups = [([], []) for _ in boundaries]
        for side, tokens in enumerate(tokenizations):
            for token, end in zip(*tokens):
                groups[bisect_left(boundaries, end)][side].append(str(token))
        index_pairs = {
            (bisect_left(a_ends, pos + 1), bisect_left(b_ends, pos + 1))
            for pos in range(max(boundaries, default=0))
        }
        serialized = ";".join("|".join(map(",".join, group)) for group in groups)
        links = [(a_ids[i], b_ids[j]) for i, j in index_pairs]
        aligned.append(
            ((doc_id, len(a_ids), len(b_ids), len(boundaries)), links, serialized)
        )
    doc_freq = Counter(pair for _, links, _ in aligned for pair in set(links))
    max_freq = defaultdict(int)
    for (a_id, _), n in doc_freq.items():
        max_freq[a_id] = max(max_freq[a_id], n)
    return Counter(
        (
            *sizes,
            len(links),
            sum(doc_freq[p] == max_freq[p[0]] for p in links),
            sum(map(doc_freq.get, links)),
            serialized,
        )
        for sizes, links, serialized in aligned
    )


def compute_alignments(docs, max_broadcast_pairs=10**6, counts=None):
    aligned_df = materialize(align_tokens(docs), "aligned")
    support_df = with_link_support(
        aligned_df, counts or count_links(aligned_df), max_broadcast_pairs
    )
    return support_df.select(*support_df.drop("groups").columns, "groups")


def random_texts(n_texts, fragments=TEXT_FRAGMENTS):
    rng = random.Random(n_texts)
    return [
        "".join(rng.choices(fragments, k=rng.randrange(12))) for _ in range(n_texts)
    ]


def test_batch_encoding_matches_sentencepiece():
    texts = list(filter(None, random_texts(8000, [*TEXT_FRAGMENTS, "▁"])))
    ids, offsets = PieceTokenizer(Path(TokenizerPair().b).read_bytes()).encode(
        pa.array([f" {t}" for t in texts])
    )
    assert [
        text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])
    ] == tokenizers()[2].encode(texts)


@pytest.mark.parametrize(
    ("max_broadcast_pairs", "window_bytes"), [(10**6, 10**6), (60, 7), (0, 100)]
)
def test_alignments_match_bytewise_reference(
    spark, monkeypatch, max_broadcast_pairs, window_bytes
):
    monkeypatch.setattr("lakedock.llm.alignment._WINDOW_BYTES", window_bytes)
    monkeypatch.setattr("lakedock.llm.alignment._ROWS_AT_ONCE", window_bytes)
    rows = list(enumerate([None, "the sign ▁ is lost", *random_texts(300), "=" * 500]))
    assert bag(
        compute_alignments(documents(spark, rows), max_broadcast_pairs)
    ) == reference_alignments(rows)


def test_tied_pairs_all_rank_best_and_counts_apply_to_another_corpus(spark):
    counts = count_links(align_tokens(documents(spark, {1: "12 12", 2: "12"})))
    (number_id,), digit_ids = (side[0] for side in reference_tokenize("12"))
    assert (
        bag(counts) == {(number_id, b_id, 2, True): 1 for b_id in digit_ids}
        and len(digit_ids) == 3
    )

    aligned_df = compute_alignments(
        documents(spark, {1: "12 the", 2: None}), counts=counts
    )
    assert bag(aligned_df.drop("groups")) == {
        (1, 2, 4, 2, 4, 3, 6): 1,
        (2, 0, 0, 0, 0, 0, 0): 1,
    }
    word_ids = [side[0] for side in reference_tokenize("the")]
    assert sorted(explode_token_groups(aligned_df).collect()) == [
        (1, 0, [number_id], digit_ids),
        (1, 1, *word_ids),
    ]


@pytest.mark.parametrize("max_broadcast_pairs", [10**6, 0])
def test_handles_edge_cases_and_empty_input(spark, max_broadcast_pairs):
    docs = create_edge_case_documents(spark)
    assert bag(compute_alignments(docs, max_broadcast_pairs)) == reference_alignments(
        docs.collect()
    )
    assert compute_alignments(documents(spark, {}), max_broadcast_pairs).isEmpty()


def test_handles_20_mb_document(spark):
    phrase = "international understanding 12"
    n_repeats = 650_000
    ((_, *counts, groups),) = reference_alignments([(1, phrase)])
    aligned_df = compute_alignments(
        documents(spark, {1: " ".join([phrase] * n_repeats)})
    ).withColumn("groups", length("groups"))
    assert bag(aligned_df) == {
        (1, *(n_repeats * n for n in counts), n_repeats * (len(groups) + 1) - 1): 1
    }


def test_query_matches_reference_on_sample_data(spark, data_dir):
    docs = pq.read_table(data_dir / "sf0.001" / "documents.parquet")
    expected = reference_alignments(
        zip(docs["doc_id"].to_pylist(), docs["text"].to_pylist())
    )
    expected_hashed = Counter(
        (*row[:-1], row[-1] and plain.sha256(row[-1])) for row in expected
    )
    assert bag(token_alignments(spark, str(data_dir / "sf0.001"))) == expected_hashed
