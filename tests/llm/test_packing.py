import random
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import crc32
from tokenizers import Tokenizer

from lakedock.llm.packing import _estimate_num_shards, pack, write_buckets
from lakedock.llm.tokens import BatchTokenizer, default_tokenizer
from tests.llm.support import documents, create_edge_case_documents, generate_text
from tests.support import bag

TEXT_FRAGMENTS = [
    *"ab Z  \n\n\t\r.,'!-09é×÷ÿ😀\u00a0\u0085\u2028\u3000\x1c\u0301",
    "'s",
    "'ll",
    " the",
    "<|endoftext|>",
    "<|",
]


def encode_with_eos(text):
    return [
        *Tokenizer.from_file(default_tokenizer())
        .encode(text or "", add_special_tokens=False)
        .ids,
        1,
    ]


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_batch_encoding_matches_reference_tokenizer(name):
    rng = random.Random(5)
    tokenizer_json = (
        Path(default_tokenizer()).with_name(name).read_text(encoding="utf-8")
    )
    texts = [
        None,
        *(
            "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(12)))
            for _ in range(8000)
        ),
        "",
    ]
    ids, offsets = BatchTokenizer(tokenizer_json).encode(pa.array(texts))
    expected = Tokenizer.from_str(tokenizer_json).encode_batch(
        [text or "" for text in texts], add_special_tokens=False
    )
    assert [text_ids.tolist() for text_ids in np.split(ids, offsets[1:-1])] == [
        encoding.ids for encoding in expected
    ]


def test_encoding_is_unaffected_by_cache_eviction_and_long_words(monkeypatch):
    monkeypatch.setattr("lakedock.llm.tokens._MAX_REMEMBERED_WORDS", 20)
    rng = random.Random(6)
    tokenizer_json = Path(default_tokenizer()).read_text(encoding="utf-8")
    batch_tokenizer = BatchTokenizer(tokenizer_json)
    reference = Tokenizer.from_str(tokenizer_json)
    words = [
        "".join(rng.choices("abcdeZéß", k=length)) for length in [*range(1, 100), 5000]
    ]
    for _ in range(20):
        text = " ".join(rng.choices(words, k=30))
        assert (
            batch_tokenizer.encode(pa.array([text]))[0].tolist()
            == reference.encode(text, add_special_tokens=False).ids
        )


def test_documents_split_losslessly_into_power_of_two_chunks(spark, tmp_path):
    rng = random.Random(1)
    texts = {
        **{n: generate_text(rng, 7 * n, "fr") for n in range(12)},
        12: " the" * 63,
        13: " the" * 64,
    }
    sequences = pack(documents(spark, texts), max_length=64, n_shards=2)
    rows = sequences.collect()
    chunks = defaultdict(list)
    for row in sorted(rows, key=lambda row: row.start):
        assert row.start == sum(map(len, chunks[row.doc_id]))
        chunks[row.doc_id].append(np.frombuffer(row.ids, "<u4").tolist())
        assert row.length == len(chunks[row.doc_id][-1])
    for doc_id, text in texts.items():
        ids = encode_with_eos(text)
        expected_lengths = [64] * (len(ids) // 64) + [
            bit for bit in (32, 16, 8, 4, 2, 1) if len(ids) & bit
        ]
        assert (
            list(map(len, chunks[doc_id])) == expected_lengths
            and sum(chunks[doc_id], []) == ids
        )

    assert len({row.sequence_id for row in rows}) == len(rows)
    for (length, shard), size in Counter(
        (row.length, row.shard) for row in rows
    ).items():
        assert {
            row.position for row in rows if (row.length, row.shard) == (length, shard)
        } == set(range(size))
    assert bag(
        pack(documents(spark, texts).repartition(3), max_length=64, n_shards=2)
    ) == bag(sequences)
    assert write_buckets(sequences, str(tmp_path)) == len(rows)
    assert {path.name for path in tmp_path.glob("length=*")} == {
        f"length={2**n}" for n in range(7)
    }


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    rows = pack(docs).collect()
    assert len({row.sequence_id for row in rows}) == len(rows)
    expected = Counter(
        (row.doc_id, len(encode_with_eos(row.text))) for row in docs.collect()
    )
    assert (
        Counter((row.doc_id, row.doc_tokens) for row in rows if row.start == 0)
        == expected
    )
    assert sum(row.length for row in rows) == sum(
        n_tokens for _, n_tokens in expected.elements()
    )
    assert pack(documents(spark, {})).isEmpty()


def test_max_length_must_be_power_of_two(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(documents(spark, {}), max_length=2000)


def test_replacing_ids_with_checksum_preserves_other_columns(spark):
    docs = documents(spark, {n: generate_text(random.Random(n), 50) for n in range(5)})
    assert bag(pack(docs, keep_of_ids=crc32)) == bag(
        pack(docs).withColumn("ids", crc32("ids"))
    )


def test_shard_count_scales_with_input_size(spark):
    assert [_estimate_num_shards(spark.range(n_rows)) for n_rows in (10, 10**13)] == [
        2**10,
        2**19,
    ]
