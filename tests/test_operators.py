"""Test the generic operators against brute-force results on skewed inputs where one key has a third of the rows."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, desc, floor, lit, spark_partition_id, when

from lakedock import ReconciliationError
from lakedock.operators import skew
from lakedock.operators.components import connected_components
from lakedock.operators.ranking import max_row_per_key
from lakedock.operators.reconcile import require_same_rows
from lakedock.operators.running import LastNonNull, RunningSum, with_running_aggregates
from lakedock.operators.sampling import sample_per_key
from tests.support import bag, create_df, session_settings

SHUFFLE_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


def random_keyed_rows(n_rows):
    rng = random.Random(n_rows)
    keys = [
        "hot" if position % 3 == 0 else f"key {rng.randrange(60)}"
        for position in range(n_rows)
    ]
    return [
        (key, position, rng.choice([None, None, None, 1, 5, -2]))
        for position, key in enumerate(keys)
    ]


@pytest.mark.parametrize("descending", [False, True])
@pytest.mark.parametrize("include_current", [False, True])
def test_running_aggregates_carry_across_blocks(spark, descending, include_current):
    rows = random_keyed_rows(900)
    expected, seen = Counter(), defaultdict(list)
    for key, position, value in sorted(
        rows, key=lambda row: row[1], reverse=descending
    ):
        non_null_values = [
            v for v in [*seen[key], *[value] * include_current] if v is not None
        ]
        expected[
            key,
            position,
            sum(non_null_values),
            non_null_values[-1] if non_null_values else None,
        ] += 1
        seen[key].append(value)

    # Keys ending in 1 stay unsplit; all others are split into blocks of ten positions.
    blocked_df = create_df(spark, rows, "key string, at int, value int").withColumn(
        "block", when(~col("key").endswith("1"), floor(col("at") / 10))
    )
    aggregates = {"total": RunningSum(col("value")), "last": LastNonNull(col("value"))}
    result_df = with_running_aggregates(
        blocked_df,
        ["key"],
        ["at"],
        aggregates,
        include_current=include_current,
        descending=descending,
    )
    assert bag(result_df.select("key", "at", "total", "last")) == expected


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_salted_join_matches_unsalted_join(spark, how):
    df = create_df(
        spark,
        [*random_keyed_rows(600), *[(None, 0, None)] * 50],
        "key string, at int, value int",
    )
    lookup_df = create_df(
        spark,
        [("hot", 1), ("key 1", 2), ("unused", 3), (None, 4)],
        "key string, found int",
    )
    salted_df = skew.SkewedKeys(df, ["key"], crowded_rows=8).join(df, lookup_df, how)
    assert bag(salted_df) == bag(df.join(lookup_df, "key", how))


def test_salted_join_spreads_identical_rows_across_partitions(spark):
    df = spark.range(4000, numPartitions=40).select(
        lit("hot").alias("key"), lit(1).alias("value")
    )
    df = df.withColumn("key", when(spark_partition_id() >= 0, col("key")))
    lookup_df = create_df(spark, [("hot", 1), ("other", 2)], "key string, found int")
    with session_settings(spark, SHUFFLE_JOIN_CONF):
        joined_df = skew.SkewedKeys(df, ["key"], crowded_rows=50).join(df, lookup_df)
        partition_sizes = bag(joined_df.select(spark_partition_id()))
    assert partition_sizes.total() == 4000
    assert max(partition_sizes.values()) < 2000


def test_skewed_key_count_is_capped(spark, monkeypatch):
    monkeypatch.setattr(skew, "MAX_CROWDED_KEYS", 3)
    df = create_df(spark, random_keyed_rows(600), "key string, at int, value int")
    skewed_keys = skew.SkewedKeys(df, ["key"], crowded_rows=2)
    assert len(skewed_keys) == 3
    blocked_df = skewed_keys.with_block(df, ["at"])
    assert blocked_df.count() == 600
    assert blocked_df.filter("key = 'hot' AND block IS NULL").isEmpty()


def test_skewed_key_with_tied_timestamps_is_split_into_balanced_blocks(spark):
    df = create_df(
        spark,
        [(key, 0, position) for key, position, _ in random_keyed_rows(3000)],
        "key string, instant int, at int",
    )
    blocked_df = skew.SkewedKeys(df, ["key"], crowded_rows=100).with_block(
        df, ["instant", "at"]
    )
    block_sizes = bag(blocked_df.filter("key = 'hot'").select("block"))
    assert block_sizes.total() == 1000 and max(block_sizes.values()) < 250
    assert blocked_df.filter("key != 'hot' AND block IS NOT NULL").isEmpty()

    numbered_df = with_running_aggregates(
        blocked_df, ["key"], ["instant", "at"], {"place": RunningSum(lit(1))}
    )
    assert bag(numbered_df.filter("key = 'hot'").select("at", "place")) == Counter(
        (3 * n, n) for n in range(1000)
    )


def test_max_row_per_key_uses_code_point_order_with_nulls_lowest(spark):
    rows = [
        ("a", None, 9),
        ("a", "\uffff", 1),
        ("a", "\U0001f600", None),
        ("b", None, None),
        ("b", None, -1),
    ]
    max_rows_df = max_row_per_key(
        create_df(spark, rows, "key string, text string, n int"), ["key"], ["text", "n"]
    )
    assert set(bag(max_rows_df)) == {("a", "\U0001f600", None), ("b", None, -1)}


@pytest.mark.parametrize("edges_per_batch", ["1", "100", "10000"])
def test_connected_components_on_chain_star_and_random_graphs(spark, edges_per_batch):
    rng = random.Random(3)
    chain = [f"c{number}" for number in rng.sample(range(700), 700)]
    edges = [
        *zip(chain, chain[1:]),
        *(("hub", f"s{number}") for number in range(700)),
        ("alone", "alone"),
    ]
    edges += [(f"r{rng.randrange(900)}", f"r{rng.randrange(900)}") for _ in range(500)]
    edges += [(b, a) for a, b in edges[:50]]

    components = {}
    for a, b in edges:
        merged = components.get(a, {a}) | components.get(b, {b})
        components.update(dict.fromkeys(merged, merged))
    expected = Counter(
        (node, min(members), len(members))
        for node, members in components.items()
        if len(members) > 1
    )
    edges = create_df(spark, edges, "a string, b string")
    with session_settings(
        spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": edges_per_batch}
    ):
        assert bag(connected_components(edges)) == expected


def test_sampling_is_uniform_including_duplicates(spark):
    """Each key has 60 duplicates of one row, 20 distinct rows, and two rows that differ only in null position."""
    rows_per_key = [
        *[("copy", None)] * 60,
        *((str(number), "x") for number in range(20)),
        (None, "y"),
        ("y", None),
    ]
    n_keys, sample_size = 400, 10
    df = create_df(
        spark,
        [(key, *row) for key in range(n_keys) for row in rows_per_key],
        "key int, a string, b string",
    )
    sample = bag(sample_per_key(df, ["key"], sample_size, seed=1))

    assert Counter(key for key, *_ in sample.elements()) == dict.fromkeys(
        range(n_keys), sample_size
    )
    assert sample <= bag(df)
    sample_counts = Counter(tuple(row) for _, *row in sample.elements())
    for row, n_copies in Counter(rows_per_key).items():
        p = n_copies / len(rows_per_key)
        assert (
            abs(sample_counts[row] - n_keys * sample_size * p)
            < 4 * (n_keys * sample_size * p * (1 - p)) ** 0.5
        )
    assert (
        sum(
            (key, None, "y") in sample and (key, "y", None) in sample
            for key in range(n_keys)
        )
        < 20
    )


def test_sample_depends_on_seed_but_not_row_order_or_partitioning(spark):
    df = create_df(spark, random_keyed_rows(600), "key string, at int, value int")
    sample = bag(sample_per_key(df, ["key"], 3, seed=1))
    assert (
        bag(sample_per_key(df.orderBy(desc("at")).repartition(5), ["key"], 3, seed=1))
        == sample
    )
    assert bag(sample_per_key(df, ["key"], 3, seed=2)) != sample


@pytest.mark.parametrize(
    "other",
    [
        [("a", None), ("b", "c")],
        [("a", None), ("b", "c"), ("b", "c")],
        [(None, "a"), ("a", None), ("b", "c")],
        [("a", ""), ("a", None), ("b", "c")],
        [("a", None), ("a", None), ("bc", "")],
        [],
    ],
)
def test_reconciliation_detects_differences_in_duplicates_nulls_and_field_boundaries(
    spark, other
):
    schema = "x string, y string"
    df = create_df(spark, [("a", None), ("a", None), ("b", "c")], schema)
    require_same_rows(df, df.orderBy(desc("x")), "reordered")
    with pytest.raises(ReconciliationError, match="changed"):
        require_same_rows(df, create_df(spark, other, schema), "changed")
