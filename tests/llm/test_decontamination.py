import random
from itertools import combinations

import pytest

from lakedock.llm.decontamination import SeedConfig, decontaminate, find_contamination
from tests.llm import plain
from tests.llm.support import (
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
    uses_python_execution,
)
from tests.support import bag, create_df

BENCHMARK_WORDS = [f"w{i}" for i in range(13)]


def benchmark(spark, items):
    return create_df(spark, items, "item_id bigint, text string")


def substitute_words(words, positions):
    return " ".join("other" if i in positions else word for i, word in enumerate(words))


def test_matches_with_two_substitutions_at_any_position_but_not_three(spark):
    substitutions = [*combinations(range(13), 2), *combinations(range(13), 3)]
    docs = documents(
        spark,
        {
            n: f"before {substitute_words(BENCHMARK_WORDS, positions)} after"
            for n, positions in enumerate(substitutions)
        },
    )
    actual = collect_by_id(
        find_contamination(docs, benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])),
        "contaminated",
    )
    assert actual == {
        n: len(positions) == 2 for n, positions in enumerate(substitutions)
    }


@pytest.mark.parametrize("max_broadcast_bytes", [10**8, 4000])
def test_overlaps_match_brute_force_window_comparison(spark, max_broadcast_bytes):
    rng = random.Random(1)
    items = {
        1: generate_text(rng, 20),
        2: generate_text(rng, 40),
        3: generate_text(rng, 560),
    }
    texts = {}
    # The prefix lengths place passages at the start of a document and across a chunk boundary.
    for doc_id, (prefix_length, item_id, offset) in enumerate(
        [(0, 1, 0), (3, 2, 5), (500, 2, 0), (509, 1, 0), (9, 3, 495)]
    ):
        passage = items[item_id].split()[offset : offset + 40]
        leaked_text = substitute_words(passage, rng.sample(range(40), 4)).upper()
        texts[doc_id] = (
            f"{generate_text(rng, prefix_length)} {leaked_text}, {generate_text(rng, doc_id)}"
        )
    texts[9] = generate_text(rng, 60)

    docs = documents(spark, texts)
    result_df = find_contamination(
        docs, benchmark(spark, items.items()), max_broadcast_bytes=max_broadcast_bytes
    )
    covered = {
        (doc_id, overlap.item_id, pos)
        for doc_id, overlaps in collect_by_id(result_df, "overlaps").items()
        for overlap in overlaps
        for pos in range(overlap.start, overlap.end)
    }
    expected = {
        (d, i, pos)
        for d in texts
        for i in items
        for pos in plain.find_overlapping_words(texts[d], items[i])
    }
    assert covered == expected and {doc_id for doc_id, *_ in covered} == set(range(5))


def test_short_item_requires_full_match(spark):
    items = benchmark(
        spark,
        [
            (1, " ".join(BENCHMARK_WORDS[:8])),
            (2, "yes or no"),
            (3, "天地玄黄宇宙洪荒日月盈昃辰宿"),
        ],
    )
    texts = {
        1: f"so {' '.join(BENCHMARK_WORDS[:8])}",
        2: " ".join(BENCHMARK_WORDS[:7]),
        3: "yes or no " * 9,
        4: "序：天地玄黄，宇宙洪荒。日月盈昃，辰宿",
    }
    actual = collect_by_id(
        find_contamination(documents(spark, texts), items), "contaminated"
    )
    assert actual == {1: True, 2: False, 3: True, 4: True}


@pytest.mark.parametrize("max_broadcast_bytes", [10**8, 4000])
def test_substitution_tolerance_depends_on_item_length(spark, max_broadcast_bytes):
    items = {n: [f"item{n}word{i}" for i in range(n)] for n in range(1, 21)}
    cases = [
        (n, positions)
        for n in items
        for k in range(3 if n < 15 else 2)
        for positions in combinations(range(n), k)
    ]
    texts = {
        d: "lead " * (d % 3) + substitute_words(items[n], positions) + " tail" * (d % 2)
        for d, (n, positions) in enumerate(cases)
    }
    benchmark_df = benchmark(
        spark, [(n, " ".join(words)) for n, words in items.items()]
    )
    overlaps_by_id = collect_by_id(
        find_contamination(
            documents(spark, texts), benchmark_df, SeedConfig(), max_broadcast_bytes
        ),
        "overlaps",
    )
    for doc_id, (n, positions) in enumerate(cases):
        covered = {
            pos
            for overlap in overlaps_by_id[doc_id]
            for pos in range(overlap.start, overlap.end)
        }
        assert covered == plain.find_overlapping_words(
            texts[doc_id], " ".join(items[n])
        ), (n, positions)
        assert bool(covered) == (len(positions) <= (0 if n < 7 else 1 if n < 13 else 2))


def test_phrase_shared_by_many_items_is_reported_once(spark):
    preamble = " ".join(f"rule{i}" for i in range(30))
    items = benchmark(
        spark, [(n, f"{preamble} question{n} about{n} this{n}") for n in range(5, 300)]
    )
    result_df = find_contamination(
        documents(spark, {n: f"page {n} {preamble}" for n in range(40)}), items
    )
    assert collect_by_id(result_df, "overlaps") == {n: [(2, 32, 5)] for n in range(40)}


def test_handles_edge_cases_in_documents_and_benchmark(spark):
    docs = create_edge_case_documents(spark)
    items = benchmark(spark, [(None, "a " * 20), (None, "a " * 20), (1, None), (2, "")])
    result_df = find_contamination(docs, items)
    assert not uses_python_execution(result_df) and result_df.count() == docs.count()
    assert [
        (row.doc_id, row.overlaps) for row in result_df.filter("contaminated").collect()
    ] == [(7, [(0, 30_000, None)])]
    assert bag(decontaminate(docs, items)) == bag(
        docs.filter("doc_id IS DISTINCT FROM 7")
    )


def test_handles_empty_inputs(spark):
    docs = documents(spark, {1: " ".join(BENCHMARK_WORDS)})
    items = benchmark(spark, [(1, " ".join(BENCHMARK_WORDS))])
    assert bag(decontaminate(docs, benchmark(spark, []))) == bag(docs)
    assert find_contamination(documents(spark, {}), items).isEmpty()


def test_rejects_seed_masks_that_could_miss_an_overlap():
    with pytest.raises(ValueError, match="miss an overlap"):
        SeedConfig(masks=("1111011",))
