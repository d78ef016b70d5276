import random

import numpy as np
import pytest

from lakedock.llm.byte_network import PADDING, ByteNetwork, NetworkConfig
from lakedock.llm.language import (
    LanguageModel,
    fit_language_model,
    identify_languages,
    filter_by_language_score,
)
from tests.llm.support import (
    collect_by_id,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import bag

SHORT_TRAINING_DESIGN = NetworkConfig(steps=120)


@pytest.fixture(scope="module")
def labelled(spark):
    rng = random.Random(1)
    langs = ["en"] * 200 + ["de"] * 20 + ["fr"] * 5
    return documents(
        spark,
        [(n, generate_text(rng, 150, lang), lang) for n, lang in enumerate(langs)],
    )


@pytest.fixture(scope="module")
def model(labelled):
    return fit_language_model(labelled, sample_size=60, design=SHORT_TRAINING_DESIGN)


def test_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    network = ByteNetwork(
        3, NetworkConfig(window=12, embedding=3, filters_per_width=2), rng
    )
    network.weights = {
        name: weight.astype(float) for name, weight in network.weights.items()
    }
    windows = rng.integers(0, 257, (5, network.input_width))
    classes = np.array([0, 1, 2, 1, 0])

    def compute_loss():
        return -np.log(network.probabilities(windows)[np.arange(5), classes]).mean()

    for name, gradient in network.gradients(windows, classes).items():
        max_index = np.unravel_index(np.abs(gradient).argmax(), gradient.shape)
        base_loss = compute_loss()
        network.weights[name][max_index] += 1e-3
        assert (compute_loss() - base_loss) / 1e-3 == pytest.approx(
            gradient[max_index], rel=0.02
        )
        network.weights[name][max_index] -= 1e-3


def test_classifies_unseen_text_including_rare_languages(spark, model):
    rng = random.Random(2)
    langs = dict(enumerate(["en", "de", "fr"] * 30))
    texts = {n: generate_text(rng, 5 + n, lang) for n, lang in langs.items()}
    docs = documents(
        spark, {n: text.upper() if n % 2 else text for n, text in texts.items()}
    )
    assert collect_by_id(identify_languages(docs, model), "lang_pred") == langs


def test_scores_full_text_and_filters_out_mixed_language_documents(spark, model):
    rng = random.Random(3)
    text_by_lang = {
        lang: generate_text(rng, 400, lang)[:2000] for lang in ("en", "de", "fr")
    }
    docs = documents(
        spark,
        {
            1: text_by_lang["en"] + generate_text(rng, 5000, "de"),
            2: " ".join(text_by_lang.values()),
        },
    )
    assert collect_by_id(identify_languages(docs, model), "lang_pred")[1] == "de"
    assert bag(filter_by_language_score(docs, model).select("doc_id")) == {(1,): 1}


def test_model_is_independent_of_partitioning(labelled, model):
    retrained = fit_language_model(
        labelled.repartition(5), sample_size=60, design=SHORT_TRAINING_DESIGN
    )
    assert all(
        np.array_equal(weight, retrained.network.weights[name])
        for name, weight in model.network.weights.items()
    )


def test_handles_edge_cases(spark, model):
    docs = create_edge_case_documents(spark)
    rows = identify_languages(docs, model).collect()
    assert len(rows) == docs.count() and all(0 <= row.score <= 1 for row in rows)
    assert {row.doc_id for row in rows if (row.lang_pred, row.score) == ("und", 0)} == {
        None,
        0,
        1,
        2,
        4,
        6,
    }
    assert bag(filter_by_language_score(docs, model, min_score=0)) == bag(
        docs.filter(docs.text.rlike(r"\p{L}"))
    )
    assert fit_language_model(docs, design=SHORT_TRAINING_DESIGN).languages == ("en",)


def test_handles_empty_training_and_prediction_inputs(spark, model):
    empty_model = fit_language_model(documents(spark, {}))
    assert bag(identify_languages(documents(spark, {1: "words"}), empty_model)) == {
        (1, "und", 0.0): 1
    }
    assert bag(
        filter_by_language_score(
            documents(spark, {1: "words", 2: "12", 3: None}), empty_model
        ).select("doc_id")
    ) == {(1,): 1}
    assert identify_languages(documents(spark, {}), model).isEmpty()


def reference_probabilities(network, text):
    """Compute class probabilities by looping over every window, filter and position."""
    weights = network.weights
    window_size = network.design.window
    data = text.lower().encode()
    weighted_sum, total_letters = 0, 0
    for start in range(0, len(data), window_size):
        symbols = [
            *data[start : start + network.input_width],
            *[PADDING] * network.input_width,
        ]
        patches = [
            weights["embedding"][symbols[pos : pos + network.reach]].ravel()
            for pos in range(window_size)
        ]
        pooled = [
            max(patch @ kernel for patch in patches) for kernel in weights["filters"].T
        ]
        exp_logits = np.exp(
            np.maximum(pooled + weights["filter_bias"], 0) @ weights["output"]
            + weights["output_bias"]
        )
        n_letters = sum(
            byte >= 0x80 or chr(byte).isalpha()
            for byte in data[start : start + window_size]
        )
        weighted_sum = weighted_sum + n_letters * exp_logits / exp_logits.sum()
        total_letters = total_letters + n_letters
    return weighted_sum / total_letters


def test_predictions_match_reference_forward_pass(spark, model, monkeypatch):
    monkeypatch.setattr("lakedock.llm.language._WINDOWS_AT_ONCE", 3)
    rng = random.Random(4)
    texts = {
        n: f"{generate_text(rng, 3 * n + 1, 'fr').upper()} {'12 ' * 9 * n}{generate_text(rng, 4 * n, 'de')}"
        for n in range(10)
    }
    for row in identify_languages(documents(spark, texts).coalesce(1), model).collect():
        probs = reference_probabilities(model.network, texts[row.doc_id])
        assert (row.lang_pred, row.score) == (
            model.languages[probs.argmax()],
            pytest.approx(probs.max(), abs=1e-4),
        )


def test_ties_resolve_to_first_language(spark):
    network = ByteNetwork(2, SHORT_TRAINING_DESIGN, np.random.default_rng(0))
    network.weights["output"][:] = 0
    predictions_df = identify_languages(
        documents(spark, {1: "words"}), LanguageModel(("de", "en"), network)
    )
    assert bag(predictions_df) == {(1, "de", 0.5): 1}


def test_training_tolerates_many_spurious_labels(spark):
    rng = random.Random(5)
    rows = [
        (n, generate_text(rng, 30, lang), lang)
        for n, lang in enumerate(["en", "de"] * 1500)
    ]
    rows += [(-n, generate_text(rng, 30), f"label {n}") for n in range(1, 1501)]
    model = fit_language_model(documents(spark, rows), design=SHORT_TRAINING_DESIGN)
    test_df = documents(
        spark, {1: generate_text(rng, 80, "en"), 2: generate_text(rng, 80, "de")}
    )
    assert len(model.languages) == 1502 and collect_by_id(
        identify_languages(test_df, model), "lang_pred"
    ) == {1: "en", 2: "de"}
