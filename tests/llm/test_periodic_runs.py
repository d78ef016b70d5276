import random
from collections import Counter, defaultdict

import numpy as np
import pytest

from lakedock.llm.grammar import build_re_pair_grammar
from lakedock.llm.periodic_runs import collapse_runs, find_runs
from lakedock.llm.queries import run_summaries
from lakedock.llm.words import sizes_to_offsets
from tests.llm import plain
from tests.llm.support import documents, create_edge_case_documents, generate_text
from tests.support import bag, get_executed_plan


def fibonacci_word(length):
    previous, current = [0], [0, 1]
    while len(current) < length:
        previous, current = current, current + previous
    return current[:length]


def random_texts(rng):
    def random_segment():
        return rng.choices(
            range(rng.choice([1, 2, 3, 9])), k=rng.randrange(14)
        ) * rng.choice([1, 1, 2, 5])

    return [
        [word for _ in range(rng.randrange(4)) for word in random_segment()]
        * rng.choice([1, 2])
        for _ in range(4)
    ]


def flatten_with_offsets(texts):
    return np.array(
        [word for text in texts for word in text], np.int32
    ), sizes_to_offsets(np.array(list(map(len, texts))))


@pytest.mark.parametrize("min_length", [2, 5, 12])
def test_runs_match_brute_force_reference(min_length, monkeypatch):
    monkeypatch.setattr("lakedock.llm.periodic_runs._PERIODS_AT_ONCE", 200)
    rng = random.Random(min_length)
    repetitive_texts = [
        fibonacci_word(1500),
        [i.bit_count() % 2 for i in range(2100)],
        [7] * 300,
        [],
        [7] * 300,
    ]
    for texts in [repetitive_texts, [[]], *(random_texts(rng) for _ in range(150))]:
        words, offsets = flatten_with_offsets(texts)
        start, end, period = find_runs(words, offsets, min_length)
        runs_per_text = (plain.periodic_runs(text, min_length) for text in texts)
        expected = [
            (offset + pos, *rest)
            for runs, offset in zip(runs_per_text, offsets)
            for pos, *rest in runs
        ]
        assert list(zip(start, end - start, period)) == expected


@pytest.mark.parametrize("max_rounds", [0, 3, 64])
def test_runs_are_independent_of_compression_rounds(max_rounds, monkeypatch):
    monkeypatch.setattr("lakedock.llm.grammar._MAX_ROUNDS", max_rounds)
    text = [word for length in range(80) for word in range(length)] + fibonacci_word(
        200
    )
    start, end, period = find_runs(*flatten_with_offsets([text]), 12)
    assert list(zip(start, end - start, period)) == list(
        map(tuple, plain.periodic_runs(text, 12))
    )


def test_grammar_derives_every_text_with_one_expansion_per_symbol():
    rng = random.Random(1)
    for texts in (random_texts(rng) for _ in range(50)):
        words, offsets = flatten_with_offsets(texts)
        nodes, expansions_by_symbol = build_re_pair_grammar(
            words, offsets
        ), defaultdict(set)
        spans = {
            *zip(nodes.start, nodes.end),
            *((pos, pos + 1) for pos in range(len(words))),
        }
        for symbol, start, boundary, end in zip(*nodes):
            assert {(start, boundary), (boundary, end)} <= spans
            expansions_by_symbol[symbol].add(
                (tuple(words[start:boundary]), tuple(words[boundary:end]))
            )
        assert all(len(expansions) == 1 for expansions in expansions_by_symbol.values())
        assert len(nodes.symbol) == sum(len(text) - 1 for text in texts if text)
        assert all(
            (start, end) in spans
            for start, end in zip(offsets, offsets[1:])
            if start < end
        )


def test_grammar_merges_most_frequent_pair_first_and_compresses_repetition():
    nodes = build_re_pair_grammar(
        *flatten_with_offsets([[0, 1, 2, 3, 0, 1, 2, 4, 1, 2]])
    )
    assert nodes.start[nodes.symbol == 5].tolist() == [1, 5, 8] and nodes.start[
        nodes.symbol == 6
    ].tolist() == [0, 4]
    assert (
        len(
            set(
                build_re_pair_grammar(
                    *flatten_with_offsets([list(range(50)) * 2000])
                ).symbol
            )
        )
        < 80
    )


def test_collapse_keeps_one_period_and_preserves_whitespace(spark):
    texts = {
        1: " Start\n" + "go on,\n" * 6 + "\nénd ",
        2: "go on " * 5 + "go",
        3: "é\t" * 12,
    }
    assert sorted(collapse_runs(documents(spark, texts).coalesce(1)).collect()) == [
        (1, 14, [(1, 12, 2)], " Start\ngo on,\n\nénd "),
        (2, 11, [], texts[2]),
        (3, 12, [(0, 12, 1)], "é\t"),
    ]


def test_summaries_match_reference_and_ties_resolve_to_first_run(spark):
    rng = random.Random(2)
    texts = [" ".join(map(str, text)) for _ in range(20) for text in random_texts(rng)]
    texts += [None, "a b " * 6 + "x " + "c " * 12, f"{generate_text(rng, 300)}\n" * 2]
    expected = Counter()
    for doc_id, words in enumerate(map(plain.words, texts)):
        runs = plain.periodic_runs(words, 12)
        start, length, period = max(runs, key=lambda run: run[1], default=[None] * 3)
        hash_inputs = "".join("{},{},{}\n".format(*run) for run in runs), " ".join(
            plain.collapsed(words, runs)
        )
        exponent = length and 1000 * length // period
        expected[
            doc_id,
            len(runs),
            start,
            length,
            period,
            exponent,
            *map(plain.sha256, hash_inputs),
        ] += 1
    summaries = run_summaries(documents(spark, dict(enumerate(texts))))
    assert bag(summaries) == expected and "Exchange" not in get_executed_plan(summaries)


def test_handles_edge_cases_and_empty_input(spark):
    docs = create_edge_case_documents(spark)
    result_df = collapse_runs(docs)
    expected = (
        (n, len(plain.words(text)), "a " if n == 7 else text or "")
        for n, text, *_ in docs.collect()
    )
    assert bag(result_df.drop("runs")) == Counter(expected)
    assert result_df.filter("size(runs) > 0").select("doc_id", "runs").collect() == [
        (7, [(0, 30_000, 1)])
    ]
    assert collapse_runs(documents(spark, {})).isEmpty()
    with pytest.raises(ValueError, match="at least 2"):
        collapse_runs(docs, min_length=1)


def test_handles_20_mb_document(spark):
    passage = " ".join(f"w{i:012}" for i in range(500_000))
    (row,) = collapse_runs(
        documents(spark, {1: f"{passage} " * 3 + "loop " * 100_000})
    ).collect()
    assert (
        row.runs == [(0, 1_500_000, 500_000), (1_500_000, 100_000, 1)]
        and row.text == f"{passage} loop "
    )
