import random
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from lakedock.llm.mcd import GroupedMcd
from lakedock.llm.quality import (
    STATISTICS,
    QualityRules,
    evaluate_quality,
    compute_text_statistics,
)
from tests.llm import plain
from tests.llm.support import (
    EDGE_CASE_TEXTS,
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import bag


def create_point_clouds_df(spark, **groups):
    rows = [
        {"group": group, "vector": vector}
        for group, points in groups.items()
        for vector in points.tolist()
    ]
    return spark.createDataFrame(pa.Table.from_pylist(rows))


def test_mcd_handles_25_percent_outliers_and_identical_points(spark):
    rng = np.random.default_rng(0)
    scatter = np.array([[1, 0.8, 0], [0.8, 1, 0], [0, 0, 4]])
    points = np.vstack(
        [
            rng.multivariate_normal([1, 2, 3], scatter, 6000),
            rng.normal([4, -1, 3], 0.1, (2000, 3)),
        ]
    )
    equal, mixed = sorted(
        GroupedMcd(
            create_point_clouds_df(spark, mixed=points, equal=np.ones((5, 3))), 3, 0.7
        )
        .reweighted()
        .collect()
    )
    assert mixed.center == pytest.approx([1, 2, 3], abs=0.1)
    assert mixed.scatter == pytest.approx(scatter.ravel(), abs=0.3)
    assert equal.center == [1, 1, 1]
    for row in (equal, mixed):
        assert np.reshape(row.scatter, (3, 3)) @ np.reshape(
            row.precision, (3, 3)
        ) == pytest.approx(np.eye(3), abs=1e-9)


def test_mcd_matches_exhaustive_search_on_small_groups(spark):
    def generate_points(rng):
        return np.vstack(
            [
                rng.multivariate_normal([0, 0], [[1, 0.9], [0.9, 1]], 9),
                rng.normal([3, -3], 1, (3, 2)),
            ]
        )

    groups = {
        f"cloud{seed}": generate_points(np.random.default_rng(seed))
        for seed in range(8)
    }
    rows = (
        GroupedMcd(create_point_clouds_df(spark, **groups), 2, 0.75, tolerance=1e-9)
        .raw()
        .collect()
    )
    assert len(rows) == len(groups)
    for row in rows:
        subsets = map(np.array, combinations(groups[row.group], 9))
        best_subset = min(subsets, key=lambda subset: np.linalg.det(np.cov(subset.T)))
        assert row.center == pytest.approx(best_subset.mean(axis=0))
        assert row.scatter == pytest.approx(np.cov(best_subset.T, bias=True).ravel())


def test_text_statistics_match_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "a\n",
        "\n",
        " \n",
        "\r\n",
        "é#",
        "|<😀",
        "\x0b",
        "\x1c",
        "\u00a0",
    ]
    texts = dict(
        enumerate(
            [
                *EDGE_CASE_TEXTS,
                *(
                    "".join(rng.choices(fragments, k=rng.randrange(50)))
                    for _ in range(400)
                ),
            ]
        )
    )
    stats_df = compute_text_statistics(documents(spark, texts)).select(
        "doc_id", *STATISTICS[:5]
    )
    assert bag(stats_df) == {
        (n, *plain.text_statistics(text)): 1 for n, text in texts.items()
    }


def test_rejects_document_that_only_violates_feature_correlation(spark):
    rng = random.Random(4)

    def generate_marked_text(n_capitalized, n_symbols):
        words = generate_text(rng, 600).split()
        return " ".join(
            "#" * (i < n_symbols) + (w.title() if i < n_capitalized else w)
            for i, w in enumerate(words)
        )

    texts = [
        *(
            generate_marked_text(n_headings, n_headings)
            for n_headings in range(60, 600, 2)
        ),
        generate_marked_text(500, 120),
    ]
    assert collect_by_id(
        evaluate_quality(documents(spark, dict(enumerate(texts)))), "kept"
    ) == {n: n < 270 for n in range(271)}


def test_per_source_baseline_is_robust_to_duplicated_junk(spark):
    rng = random.Random(2)

    def generate_tabular_text():
        return generate_text(rng, 200).replace(" ", "|| ")

    inliers = [(generate_text(rng, 200), "web") for _ in range(300)] + [
        (generate_tabular_text(), "tables") for _ in range(150)
    ]
    junk = [
        (generate_tabular_text(), "web"),
        (generate_text(rng, 200).upper(), "web"),
    ] + [(generate_tabular_text(), "web")] * 400
    docs_df = documents(
        spark,
        [(n, text, "en", source) for n, (text, source) in enumerate(inliers + junk)],
    )
    kept_by_id = collect_by_id(
        evaluate_quality(docs_df, QualityRules(prior_documents=10)), "kept"
    )
    assert kept_by_id == {n: n < len(inliers) for n in range(len(inliers + junk))}


def test_small_source_falls_back_to_language_baseline(spark):
    rng = random.Random(3)
    rows = [(n, generate_text(rng, 200), "en", "web") for n in range(100)]
    rows += [
        (100, generate_text(rng, 200), "en", "tiny"),
        (101, generate_text(rng, 200).upper(), "en", "tiny"),
    ]
    assert collect_by_id(evaluate_quality(documents(spark, rows)), "kept") == {
        n: n != 101 for n in range(102)
    }


def test_base_rule_thresholds(spark):
    unique_words = [f"w{n}" for n in range(100)]
    texts = {
        1: unique_words[:49],
        2: unique_words[:50],
        3: unique_words[:75] + unique_words[:25],
        4: unique_words[:74] + unique_words[:25],
    }
    result_df = evaluate_quality(
        documents(spark, {n: " ".join(words) for n, words in texts.items()})
    )
    assert collect_by_id(result_df, "base_failed") == {
        1: True,
        2: False,
        3: False,
        4: True,
    }


def test_handles_edge_case_rows_and_empty_input(spark):
    docs_df = create_edge_case_documents(spark).union(
        create_edge_case_documents(spark).filter("doc_id < 0").replace("en", None)
    )
    rows = evaluate_quality(docs_df).collect()
    assert len(rows) == docs_df.count()
    assert all(not row.kept and row.distance is None for row in rows if row.base_failed)
    (null_lang_row,) = (row for row in rows if row.lang is None and not row.base_failed)
    assert null_lang_row.kept and null_lang_row.distance == pytest.approx(0, abs=1e-6)
    assert evaluate_quality(documents(spark, {})).isEmpty()


def test_keeps_document_at_cutoff(spark, monkeypatch):
    monkeypatch.setattr("lakedock.llm.quality._cutoff", lambda *_: 0.0)
    (row,) = evaluate_quality(
        documents(spark, {1: generate_text(random.Random(5), 80)})
    ).collect()
    assert row.distance == row.cutoff and row.kept
