import pytest
from pyspark.sql.functions import xxhash64

from lakedock.llm.corpus import (
    select_keyed_texts,
    with_bloom_filter_match,
    drop_by_keys,
)
from tests.llm.support import documents, with_conflicting_columns
from tests.support import bag


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    flagged_df = with_bloom_filter_match(
        spark.range(20_000), spark.range(1000), xxhash64("id"), n_cells=250
    )
    matched_ids = {row.id for row in flagged_df.filter("may_match").collect()}
    assert set(range(1000)) <= matched_ids and len(matched_ids) < 1400


@pytest.mark.parametrize("max_broadcast_rows", [10**6, 1])
def test_drop_by_keys_is_independent_of_broadcast_threshold(
    spark, monkeypatch, max_broadcast_rows
):
    monkeypatch.setattr("lakedock.llm.corpus._MAX_BROADCAST_ROWS", max_broadcast_rows)
    docs = with_conflicting_columns(
        documents(spark, [(n, "text") for n in [*range(60), 1, 2, None]])
    )
    drop_keys_df = select_keyed_texts(docs.filter("doc_id % 2 = 0"))
    expected_df = docs.filter("doc_id % 2 IS DISTINCT FROM 0")
    assert bag(drop_by_keys(docs, drop_keys_df)) == bag(expected_df)
    assert bag(
        drop_by_keys(docs, drop_keys_df, select_keyed_texts(docs.filter("doc_id = 1")))
    ) == bag(expected_df.distinct())
