"""All documents and credentials in these tests are synthetic."""

import random
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import length
from tokenizers import Tokenizer

import corpus_pipeline
from lakedock import session
from lakedock.llm.tokens import default_tokenizer
from tests.llm.support import (
    DOCUMENTS_SCHEMA,
    documents,
    create_edge_case_documents,
    generate_text,
)
from tests.support import create_arrow_table, bag

LEAKED_TEXT = generate_text(random.Random(9), 30)


@pytest.fixture
def tables(tmp_path):
    pq.write_table(
        create_arrow_table([(1, LEAKED_TEXT)], "item_id bigint, text string"),
        tmp_path / "benchmark.parquet",
    )
    return str(tmp_path)


def test_pipeline_applies_all_stages_and_removes_intermediate_output(
    spark, tables, tmp_path, monkeypatch
):
    rng = random.Random(1)
    clean_texts = {
        n: generate_text(rng, 3000 if n == 0 else 60, ["en", "de"][n % 2])
        for n in range(12)
    }
    dirty_texts = {
        20: None,
        21: "12 34",
        22: clean_texts[1],
        23: f"{clean_texts[0]} more",
        24: f"{generate_text(rng, 50)} {LEAKED_TEXT}",
    }
    prefix = generate_text(rng, 50)
    texts = {**clean_texts, **dirty_texts, 30: f"{prefix} password=madeUp1234567 end"}
    rows = [(n, text, ["en", "de"][n % 2], "web") for n, text in texts.items()]
    pq.write_table(
        create_arrow_table(rows, DOCUMENTS_SCHEMA), Path(tables, "documents.parquet")
    )

    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path / "shared"))
    sequences = corpus_pipeline.run(spark, tables).collect()
    ids_by_doc = defaultdict(list)
    decode = Tokenizer.from_file(default_tokenizer()).decode
    for row in sorted(sequences, key=lambda row: row.start):
        ids_by_doc[row.doc_id] += np.frombuffer(row.ids, "<u4").tolist()
    assert {n: decode(ids[:-1]) for n, ids in ids_by_doc.items()} == {
        **clean_texts,
        30: f"{prefix} [SECRET] end",
    }
    assert [path.name.split("-")[0] for path in (tmp_path / "shared").iterdir()] == [
        "packing"
    ]


@pytest.mark.parametrize("stage", corpus_pipeline.STAGES, ids=lambda stage: stage[0])
def test_each_stage_handles_edge_cases_and_empty_input(spark, tables, stage):
    name, transform = stage
    docs = create_edge_case_documents(spark).withColumn(
        "n_chars", length("text").cast("bigint")
    )
    result_df = transform(spark, docs, tables)
    if name == "packing":
        assert result_df.filter("start = 0").count() == docs.count()
    else:
        # Texts without words are duplicates of document 0, and the other null-ID row is a duplicate of document 50.
        deduplicated_df = docs.filter("doc_id NOT IN (1, 2)").distinct()
        expected_df = {
            "language": docs.filter(docs.text.rlike(r"\p{L}")),
            "near_duplicates": deduplicated_df,
        }.get(name, docs)
        assert result_df.dtypes == docs.dtypes and bag(result_df) == bag(expected_df)
    assert transform(spark, documents(spark, {}), tables).isEmpty()
