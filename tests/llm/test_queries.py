"""Check query results on the sample tables against reference implementations and ground-truth labels."""

import zlib
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from lakedock.llm import queries
from lakedock.llm.tokens import default_tokenizer
from tests.llm import plain
from tests.llm.support import collect_by_id
from tests.support import bag


def get_column_by_key(tables_dir, table_name, column_name):
    table = pq.read_table(Path(tables_dir, f"{table_name}.parquet"))
    return dict(zip(table[0].to_pylist(), table[column_name].to_pylist()))


@pytest.fixture(scope="module")
def texts(sample_tables):
    return get_column_by_key(sample_tables, "documents", "text")


def test_benchmark_overlaps(spark, sample_tables, texts):
    items = [
        item.lower().split()
        for item in get_column_by_key(sample_tables, "benchmark", "text").values()
    ]
    normalized_texts = {n: " ".join(text.lower().split()) for n, text in texts.items()}
    exact_match_ids = {
        n
        for n, text in normalized_texts.items()
        if any(" ".join(item) in text for item in items)
    }
    actual = collect_by_id(
        queries.benchmark_overlaps(spark, sample_tables), "contaminated"
    )
    assert exact_match_ids and actual.keys() == texts.keys()
    assert (
        exact_match_ids <= {n for n in actual if actual[n]}
        and sum(actual.values()) <= len(exact_match_ids) + 2
    )


@pytest.mark.parametrize(
    ("query", "scan", "kinds"),
    [
        (queries.secret_spans, plain.secrets, ("assign", "access", "hex")),
        (
            queries.personal_data_spans,
            plain.personal_data,
            ("email", "ip", "card", "phone"),
        ),
    ],
)
def test_span_reports(spark, sample_tables, texts, query, scan, kinds):
    def build_report(spans):
        counts = (sum(span[0] == kind for span in spans) for kind in kinds)
        return (
            *counts,
            plain.sha256(plain.format_spans(spans)),
            plain.format_spans(spans),
        )

    assert bag(query(spark, sample_tables)) == {
        (n, *build_report(scan(text))): 1 for n, text in texts.items()
    }


def test_packed_sequences(spark, sample_tables, texts):
    encodings = Tokenizer.from_file(default_tokenizer()).encode_batch(
        list(texts.values()), add_special_tokens=False
    )
    token_ids = {
        n: np.array([*encoding.ids, 1], "<u4") for n, encoding in zip(texts, encodings)
    }
    rows = queries.packed_sequences(spark, sample_tables).collect()
    assert sum(row.length for row in rows) == sum(map(len, token_ids.values()))
    assert all(
        zlib.crc32(token_ids[row.doc_id][row.start : row.start + row.length])
        == row.ids_crc32
        for row in rows
    )


def test_language_prediction_accuracy_on_held_out_set(spark, sample_tables):
    langs = get_column_by_key(sample_tables, "documents", "lang")
    rows = queries.predicted_languages(spark, sample_tables).collect()
    assert {row.doc_id: row.held_out for row in rows} == {
        n: zlib.crc32(str(n).encode()) % 5 == 0 for n in langs
    }
    assert (
        np.mean([row.lang_pred == langs[row.doc_id] for row in rows if row.held_out])
        >= 0.98
    )


def test_repeated_substrings(spark, sample_tables, texts):
    expected = {
        n: plain.sha256(" ".join(words))
        for n, words in plain.remove_duplicate_spans(texts, 20).items()
    }
    assert (
        collect_by_id(queries.repeated_substrings(spark, sample_tables), "kept_sha256")
        == expected
    )


def test_url_verdicts(spark, sample_tables):
    rows = queries.url_verdicts(spark, sample_tables).collect()
    expected = {
        n: plain.site_rule(url)
        for n, url in get_column_by_key(sample_tables, "pages", "url").items()
    }
    assert {
        row.page_id: (row.host, row.path, row.rule, row.rule and row.verdict)
        for row in rows
    } == expected
    fallback_verdicts = {
        (row.junk_rule is None, row.verdict) for row in rows if row.rule is None
    }
    assert fallback_verdicts == {(True, "allow"), (False, "block")}


def test_simhash_components(spark, sample_tables, texts):
    fingerprints = {n: plain.simhash(text) for n, text in texts.items()}
    components = plain.find_hamming_components(fingerprints, 4)
    expected = {
        (n, f"{fingerprint:016x}", components[n]): 1
        for n, fingerprint in fingerprints.items()
    }
    assert bag(queries.simhash_components(spark, sample_tables)) == expected


def test_quality_verdicts_match_labels(spark, sample_tables, texts):
    labels = get_column_by_key(sample_tables, "labels", "quality")
    rows = queries.quality_verdicts(spark, sample_tables).collect()
    assert {row.doc_id: row[1:6] for row in rows} == {
        n: plain.text_statistics(text) for n, text in texts.items()
    }
    assert (
        np.mean(
            [
                row.kept == labels[row.doc_id]
                for row in rows
                if row.doc_id in labels and not row.base_failed
            ]
        )
        >= 0.99
    )
