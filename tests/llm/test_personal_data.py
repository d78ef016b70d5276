"""All names, addresses and numbers in these tests are synthetic."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import col, size

from lakedock.llm import weak_labels
from lakedock.llm.personal_data import (
    find_personal_data,
    fit_span_classifier,
    proposals,
    redact_personal_data,
)
from lakedock.sources.readers import create_small_df
from tests.llm import plain
from tests.llm.support import (
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
    uses_python_execution,
)
from tests.support import bag

TEXT_FRAGMENTS = [
    *"..  --+@()_é😀\n",
    "1",
    "25",
    "256",
    "007",
    "4111",
    "1111",
    "4111111111111111",
    "1.2.3.",
    "a",
    "b.co",
    "+1 ",
]


def test_estimates_labeler_reliabilities_without_ground_truth():
    rng = np.random.default_rng(0)
    true_reliabilities = np.array([0.95, 0.8, 0.65])
    labels = rng.choice([-1, 1], (50_000, 1))
    votes = (
        labels
        * np.where(rng.random((50_000, 3)) < true_reliabilities, 1, -1)
        * (rng.random((50_000, 3)) < 0.7)
    )
    vote_patterns, counts = np.unique(votes, axis=0, return_counts=True)
    assert weak_labels.estimate_reliabilities(
        vote_patterns, counts, 0.5
    ) == pytest.approx(true_reliabilities, abs=0.02)


def test_recovers_logistic_weights_from_soft_labels():
    features = np.random.default_rng(0).integers(3, size=(200, 2))
    true_weights = np.array([2.0, -1.0, 0.0])
    targets = 1 / (1 + np.exp(-true_weights[features].sum(axis=1) + 0.5))
    fitted_weights = weak_labels.fit_logistic(
        features, 4, targets, np.full(200, 1e6), np.full(200, -0.5), penalty=0.01
    )
    assert fitted_weights == pytest.approx([*true_weights, 0], abs=1e-3)


def test_detects_unseen_names_from_context_when_all_labelers_abstain(spark):
    rng = random.Random(7)
    prefixes = {
        True: ["spoke with", "thanks to", "painted by"],
        False: ["flew into", "south of", "stayed in"],
    }

    def generate_mention(doc_id, in_gazetteer):
        is_person = doc_id % 2 == 0
        words = [f"Z{generate_text(rng, 1, 'fr')}q" for _ in range(2)]
        if in_gazetteer:
            words[0 if is_person else 1] = rng.choice(
                ["Quorla", "Brindle"] if is_person else ["Harbour", "Ridge"]
            )
        return f"{generate_text(rng, 4)} {rng.choice(prefixes[is_person])} {' '.join(words)} {generate_text(rng, 3)}"

    entries = {"QUORLA": True, "brindle": True, "Harbour": False, "Ridge": False}
    rows = [("name", *entry) for entry in entries.items()]
    gazetteer = create_small_df(
        spark, rows, "kind string, entry string, is_personal boolean"
    )
    train_df = documents(
        spark, {n: generate_mention(n, in_gazetteer=n % 3 == 0) for n in range(1200)}
    )
    proposals_col = proposals(col("text")).alias("proposals")
    classifier = fit_span_classifier(train_df.select(proposals_col), gazetteer)

    test_df = documents(
        spark, {n: generate_mention(n, in_gazetteer=False) for n in range(400)}
    )
    detected_ids = [
        row.doc_id
        for row in test_df.filter(
            size(classifier.accepted(proposals_col)) > 0
        ).collect()
    ]
    true_positives = sum(doc_id % 2 == 0 for doc_id in detected_ids)
    assert true_positives >= 0.95 * 200 and true_positives >= 0.95 * len(detected_ids)


def test_span_without_votes_scores_base_rate_and_threshold_is_inclusive(spark):
    (row,) = find_personal_data(
        documents(spark, {1: "the Quiet Mountain"}), threshold=0.25
    ).collect()
    assert row.spans == [(4, 18, "name", False, 0.25)]


def test_base_spans_match_reference_scan(spark):
    rng = random.Random(6)
    texts = {
        n: "".join(rng.choices(TEXT_FRAGMENTS, k=rng.randrange(50)))
        for n in range(1500)
    }
    texts |= {
        -1: "a@b.c_d@e.f",
        -2: "1.2.3.4.5.6.7.8 0000000000255.1.1.1",
        -3: "1" * 5000,
        -4: "x@" + "a." * 5000,
    }
    result_df = find_personal_data(documents(spark, texts))
    base_spans = {
        n: [(s.kind, s.start, s.end) for s in spans if s.base]
        for n, spans in collect_by_id(result_df, "spans").items()
    }
    expected = {n: plain.personal_data(text) for n, text in texts.items()}
    assert not uses_python_execution(result_df) and base_spans == expected
    assert {span[0] for spans in expected.values() for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }


def test_labeler_votes_add_spans_without_false_positives(spark):
    expected = {
        "Dear Maria Quorble, hello": "Dear [PERSONAL], hello",
        "ask Dr. Zuko Quorble today": "ask Dr. [PERSONAL] today",
        "call me at 212-555-0199 now": "call me at [PERSONAL] now",
        "my SSN is 123-45-6789": "my SSN is [PERSONAL]",
        "write to zq [at] example [dot] org": "write to [PERSONAL]",
        "card number 4111 1111 1111 1112": "card number [PERSONAL]",
        "phone +1 (212) 555-0199": "phone [PERSONAL]",
        "under the Apache License and on Green Street": None,
        "the Quiet Mountain": None,
        "order number 1234 5678 9012 3456": None,
        "version 300.1.2.3": None,
        "serial 000-12-3456": None,
    }
    redacted = collect_by_id(
        redact_personal_data(documents(spark, dict(enumerate(expected)))), "text"
    )
    assert redacted == {
        n: result or text for n, (text, result) in enumerate(expected.items())
    }


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    assert bag(redact_personal_data(docs)) == bag(docs)
    duplicates_df = documents(spark, [(None, "a" * 200_000 + " a@b.org")] * 2)
    actual = [
        [span[:3] for span in row.spans]
        for row in find_personal_data(duplicates_df).collect()
    ]
    assert actual == [[(200_001, 200_008, "email")]] * 2
    assert find_personal_data(documents(spark, {})).isEmpty()
