"""Tests for secret detection and redaction. All credentials are fake."""

import random
import re

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from lakedock.llm.secret_scan import (
    BASE_RULES,
    FORMAT_RULES,
    SecretRule,
    find_secrets,
    redact_secrets,
)
from lakedock.llm.trigrams import (
    MATCH_ALL,
    AllOf,
    search,
    build_trigram_index,
    build_trigram_query,
)
from tests.llm import plain
from tests.llm.support import (
    collect_by_id,
    documents,
    create_edge_case_documents,
    uses_python_execution,
)
from tests.support import bag

TEXT_FRAGMENTS = [
    *"token PassWord api_key apikey ſecret AKIA ABCDEFG 0123abcd 😀é".split(),
    "=",
    ": ",
    '"',
    " ",
    "\n",
]

TEXTS = st.lists(
    st.sampled_from(["a", "b", "ab", "abc", "Bca", "é", " "]), max_size=6
).map("".join)

PATTERNS = st.recursive(
    st.sampled_from(
        ["a", "b", "ab", "abc", "Bca", "[ab]", "[^a]", ".", r"\b", "(?=a)", "é"]
    ),
    lambda inner: st.one_of(
        st.lists(inner, min_size=2, max_size=4).map("".join),
        st.tuples(inner, inner).map("(?:{0[0]}|{0[1]})".format),
        st.tuples(inner, st.sampled_from(["?", "*", "+", "{2}", "{2,5}"])).map(
            "({0[0]}){0[1]}".format
        ),
    ),
    max_leaves=6,
)


def matches_query(text, query):
    if isinstance(query, str):
        return query in text.lower()
    return (all if isinstance(query, AllOf) else any)(
        matches_query(text, part) for part in query.parts
    )


@settings(max_examples=300, deadline=None, database=None)
@given(PATTERNS, st.lists(TEXTS, min_size=20))
def test_trigram_query_has_no_false_negatives(pattern, texts):
    query = build_trigram_query(pattern)
    assert all(matches_query(text, query) for text in texts if re.search(pattern, text))


@pytest.mark.parametrize(
    "pattern",
    ["[0-9a-f]{16,}", "ab|cde", r"\p{L}abc", "[a[bc]]def", "(?iu)secret", r"abc\v"],
)
def test_patterns_without_required_trigrams_fall_back_to_full_scan(pattern):
    assert build_trigram_query(pattern) == MATCH_ALL


def test_only_hex_rule_requires_full_scan():
    assert build_trigram_query("AKIA[A-Z0-9]+") == AllOf(frozenset({"aki", "kia"}))
    assert [
        rule.kind
        for rule in (*BASE_RULES, *FORMAT_RULES)
        if build_trigram_query(rule.pattern) == MATCH_ALL
    ] == ["hex"]


def test_postings_are_intersected_per_document_and_across_chunks(spark):
    texts = {0: "aki", 1: "kia", 2: "kia AKI", -1: "é" * 4094 + "akia", 64: "none"}
    candidates_df = search(
        build_trigram_index(documents(spark, texts)),
        {"access": build_trigram_query("AKIA")},
    )
    assert bag(candidates_df) == {(0, 0b100): 1, (-1, -(2**63)): 1}


def test_base_rules_match_reference(spark):
    rng = random.Random(3)
    texts = {
        3 * n - 500: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(40)))
        for n in range(600)
    }
    texts[5000] = "token=token=secret: abcdefghijklm " + "é0123456789abcdef " * 3000
    result_df = find_secrets(documents(spark, texts), BASE_RULES)
    expected = {doc_id: plain.secrets(text) for doc_id, text in texts.items()}
    assert (
        not uses_python_execution(result_df)
        and collect_by_id(result_df, "secrets") == expected
    )
    assert {span[0] for spans in expected.values() for span in spans} == {
        "assign",
        "access",
        "hex",
    }


def test_detects_known_secret_formats(spark):
    examples = {
        "private_key": "-----BEGIN RSA PRIVATE KEY-----\nMADEUP==\n-----END RSA PRIVATE KEY-----",
        "repository_token": "ghp_" + "Xy" * 18,
        "chat_token": "xoxb-" + "made-up-" * 2,
        "payment_key": "sk_live_" + "Xy" * 8,
        "web_token": "eyJmadeup00.eyJmadeup00.madeup00",
        "bearer_token": "Bearer " + "Xy" * 12,
    }
    docs_df = documents(
        spark,
        {
            **dict(enumerate(f"see {text} ." for text in examples.values())),
            9: "ftp://me:hush@host",
        },
    )
    expected = {
        n: [(kind, 4, 4 + len(text))] for n, (kind, text) in enumerate(examples.items())
    }
    assert collect_by_id(find_secrets(docs_df), "secrets") == {
        **expected,
        9: [("url_password", 3, 14)],
    }


def test_stored_index_determines_candidate_documents(spark, tmp_path):
    docs_df = documents(spark, {1: "a pin-1234", 2: "pin-5678"})
    rules = [SecretRule("pin", r"pin-\d+")]
    build_trigram_index(docs_df.filter("doc_id = 1")).write.parquet(
        str(tmp_path / "index")
    )
    index_df = spark.read.parquet(str(tmp_path / "index"))
    assert collect_by_id(find_secrets(docs_df, rules, index_df), "secrets") == {
        1: [("pin", 2, 10)],
        2: [],
    }


def test_merges_overlapping_secrets_into_one_placeholder(spark):
    text = f"\ufeff😀 token = {'ab' * 9}XY\ufeff, {'0' * 16}"
    redacted_df = redact_secrets(documents(spark, {1: text}), BASE_RULES)
    assert collect_by_id(redacted_df, "text") == {
        1: "\ufeff😀 [SECRET]\ufeff, [SECRET]"
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents(spark)
    assert bag(redact_secrets(docs_df)) == bag(docs_df)
    access_key = "AKIA" + "A" * 14
    duplicate_ids_df = documents(
        spark, [(None, access_key), (None, access_key), (1, access_key), (1, "clean")]
    )
    redacted_df = redact_secrets(duplicate_ids_df, BASE_RULES).select("doc_id", "text")
    assert bag(redacted_df) == {
        (None, "[SECRET]"): 2,
        (1, "[SECRET]"): 1,
        (1, "clean"): 1,
    }
    assert find_secrets(documents(spark, {}), BASE_RULES).isEmpty()
