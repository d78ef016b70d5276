import random

import pytest

from lakedock.llm.hamming_trie import find_hamming_links
from lakedock.llm.simhash import drop_near_duplicates, find_near_duplicate_groups
from tests.llm import plain
from tests.llm.support import documents, create_edge_case_documents, generate_text
from tests.support import bag, create_df


def signed(value):
    return (value + 2**63) % 2**64 - 2**63


@pytest.mark.parametrize(
    ("max_distance", "max_subtree"), [(0, 16_384), (4, 16_384), (3, 64)]
)
def test_hamming_links_yield_same_components_as_all_pairs_comparison(
    spark, max_distance, max_subtree
):
    rng = random.Random(max_distance)
    values = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(30))]
    for _ in range(500):
        values.append(
            rng.choice(values)
            ^ sum(1 << bit for bit in rng.sample(range(64), rng.randint(1, 6)))
        )
    # Add a dense cluster of fingerprints that differ in only a few bits.
    values += [values[5] ^ (rng.getrandbits(14) << 20) for _ in range(500)]
    fingerprints = sorted(set(map(signed, values)))

    fingerprints_df = create_df(
        spark, [(value,) for value in fingerprints], "fingerprint bigint"
    )
    links = find_hamming_links(fingerprints_df, max_distance, max_subtree).collect()
    assert plain.find_components(fingerprints, links) == plain.find_hamming_components(
        {f: f for f in fingerprints}, max_distance
    )
    assert len(links) < 30 * len(fingerprints)


def test_near_duplicate_groups_match_reference(spark):
    rng = random.Random(4)
    texts = {
        -3: None,
        -2: " \n",
        -1: "One",
        0: "oNE",
        1: "Été a b",
        2: "été a b",
        3: "a b c d e",
        4: "a\tb  c\nd e ",
    }
    words = generate_text(rng, 1500).split()
    for doc_id in rng.sample(range(5, 500), 60):
        words[rng.randrange(len(words))] = "changed" * rng.randint(1, 9)
        texts[doc_id] = " ".join(words) if doc_id % 5 else generate_text(rng, 50)

    fingerprints = {
        doc_id: signed(plain.simhash(text)) for doc_id, text in texts.items()
    }
    components = plain.find_hamming_components(fingerprints, 4)
    docs_df = documents(spark, texts)
    assert bag(find_near_duplicate_groups(docs_df)) == {
        (n, fingerprints[n], components[n]): 1 for n in texts
    }
    assert len(set(components.values())) < len(set(fingerprints.values()))
    assert bag(drop_near_duplicates(docs_df).select("doc_id", "text")) == {
        (n, texts[n]): 1 for n in components.values()
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents(spark)
    groups = bag(find_near_duplicate_groups(docs_df).select("doc_id", "component_id"))
    assert groups.total() == docs_df.count()
    assert {pair for pair in groups if pair[0] != pair[1]} == {
        (1, 0),
        (2, 0),
        (None, 0),
        (None, 50),
    }
    assert bag(drop_near_duplicates(docs_df)) == bag(
        docs_df.filter("doc_id NOT IN (1, 2)").distinct()
    )
    assert find_near_duplicate_groups(documents(spark, {})).isEmpty()
