import random
from os.path import commonprefix

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import count

from lakedock.llm import substrings, suffix_trees
from lakedock.llm.substrings import remove_repeated_substrings
from lakedock.llm.suffix_trees import longest_earlier_matches, find_maximal_repeats
from tests.llm import plain
from tests.llm.support import (
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import bag, create_df


def assert_matches_reference(spark, texts, window, **options):
    rows = remove_repeated_substrings(
        documents(spark, texts), window, **options
    ).collect()
    expected = plain.remove_duplicate_spans(texts, window)
    assert {row.doc_id: plain.words(row.text) for row in rows} == expected
    for row in rows:
        assert row.n_words == len(plain.words(texts[row.doc_id]))
        assert row.n_removed == row.n_words - len(expected[row.doc_id])
        assert row.n_removed == sum(end - start for start, end in row.removed)


@pytest.mark.parametrize(("window", "max_group"), [(1, 200_000), (6, 200_000), (5, 6)])
def test_small_vocabulary_texts_match_reference(spark, window, max_group):
    rng = random.Random(window)
    words = ["a ", "b\n", "A\t ", "é\u00a0é "]
    texts = {
        7 * n % 61 - 9: "".join(rng.choices(words, k=rng.randrange(60)))
        for n in range(61)
    }
    assert_matches_reference(spark, texts, window, max_group=max_group)


def passages(spark, texts):
    rows = [(doc_id, 0, 0, text.encode()) for doc_id, text in enumerate(texts)]
    return create_df(spark, rows, "doc bigint, tie bigint, start int, text binary")


@settings(deadline=None)
@given(
    st.lists(
        st.lists(st.sampled_from(["a", "a\x01", "ab", "é"]), min_size=1, max_size=12),
        min_size=1,
        max_size=4,
    )
)
def test_longest_earlier_matches_equal_brute_force_prefix_lengths(texts):
    suffixes = [words[start:] for words in texts for start in range(len(words))]
    expected = [
        max(
            (len(commonprefix([suffix, earlier])) for earlier in suffixes[:i]),
            default=0,
        )
        for i, suffix in enumerate(suffixes)
    ]
    assert (
        longest_earlier_matches(pa.array(map(" ".join, suffixes))).tolist() == expected
    )


@pytest.mark.parametrize("max_group", [4, 1000])
def test_reports_each_repeat_once_at_maximal_length(spark, max_group):
    words = [f"w{n}" for n in range(500)]
    lengths = [300, 500, 19, 20, 450, 500]
    texts = [
        " ".join([*["lead"] * doc_id, f"a{doc_id}", *words[:n], f"z{doc_id}"])
        for doc_id, n in enumerate(lengths)
    ]
    repeats_df = find_maximal_repeats(passages(spark, texts), 20, max_group).select(
        "doc", "start", "length"
    )
    assert bag(repeats_df) == {
        (1, 2, 300): 1,
        (3, 4, 20): 1,
        (4, 5, 450): 1,
        (5, 6, 500): 1,
    }


def test_extends_prefixes_until_partitions_fit_size_limit(spark):
    texts = [f"all of us say {n % 3} {n % 7} {n}" for n in range(210)]
    partitioned_df = suffix_trees._partition_by_prefix(
        suffix_trees._build_suffixes(passages(spark, texts), 4), 4, crowd=70
    )
    assert bag(partitioned_df.groupBy("prefix").agg(count("*")).drop("prefix")) == {
        (10,): 21
    }


def test_near_duplicates_do_not_inflate_suffix_count(spark):
    words = [f"w{n}" for n in range(200)]
    texts = [
        " ".join([*words[: n % 200], f"changed{n}", *words[n % 200 + 1 :]])
        for n in range(0, 2800, 7)
    ]
    segments_df = substrings._split_frequent_windows(
        passages(spark, texts).coalesce(1), 20
    ).filter("text IS NOT NULL")
    assert suffix_trees._build_suffixes(segments_df, 20).count() < 4 * len(texts)
    assert_matches_reference(spark, dict(enumerate(texts)), 20)


def test_skewed_prefixes_match_reference(spark, monkeypatch):
    monkeypatch.setattr(substrings, "_OCCURRENCES_PER_CHUNK", 1000)
    rng = random.Random(2)
    common_text, texts = generate_text(rng, 26), {}
    for doc_id in rng.sample(range(1000), 150):
        shared_text = rng.choice(
            [
                common_text,
                common_text,
                " ".join(common_text.split()[:19]),
                *list(texts.values())[:3],
            ]
        )
        texts[doc_id] = (
            f"{generate_text(rng, rng.randrange(3))} {shared_text} {generate_text(rng, rng.randrange(300))}"
        )
    assert_matches_reference(spark, texts, 20, max_group=16)


def test_preserves_whitespace_in_remaining_text(spark):
    docs_df = documents(
        spark, {2: " x\ta b  c\n\ny\nz a b c", 1: "a b c", 3: "a a a a a"}
    )
    assert collect_by_id(remove_repeated_substrings(docs_df, window=3), "text") == {
        1: "a b c",
        2: " x\ty\nz ",
        3: "a ",
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents(spark)
    null_id_df = docs_df.filter("doc_id IS NULL AND text IS NOT NULL")
    docs_df = docs_df.union(
        null_id_df.withColumn("doc_id", null_id_df.doc_id.isNull().cast("bigint") + 98)
    )
    result_df = remove_repeated_substrings(docs_df).select(
        "doc_id", "n_words", "n_removed"
    )
    assert result_df.count() == docs_df.count()
    assert bag(result_df.filter("n_removed > 0")) == {
        (7, 30_000, 29_999): 1,
        (None, 80, 80): 1,
    }
    assert remove_repeated_substrings(documents(spark, {})).isEmpty()
