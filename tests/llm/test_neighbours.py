import math
import re
from collections import Counter
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import AnalysisException

from lakedock.llm.neighbours import build_index, load_index
from lakedock.llm.queries import nearest_embeddings
from lakedock.llm.routing import partition_graph, find_nearest_rows
from tests.llm.support import with_conflicting_columns
from tests.support import bag, get_executed_plan

SCHEMA = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})


def create_vectors_df(spark, rows):
    table = pa.Table.from_pylist(
        [{"vec_id": vec_id, "embedding": vector} for vec_id, vector in rows], SCHEMA
    )
    df = with_conflicting_columns(spark.createDataFrame(table))
    return df.withColumns(
        {name: df.rank for name in ("partition", "partitions", "query_id", "row_block")}
    )


def random_clustered_points(n_points, n_clusters=40):
    rng = np.random.default_rng(1)
    return rng.normal(0, 3, (n_clusters, 12))[
        rng.integers(n_clusters, size=n_points)
    ] + rng.normal(size=(n_points, 12))


def distance(left, right):
    return math.sqrt(
        reduce(
            lambda acc, diff: acc + diff * diff,
            (a - b for a, b in zip(left, right)),
            0.0,
        )
    )


def reference_neighbours(queries, rows, k=10):
    neighbours = Counter()
    for query_id, query in queries:
        scored = sorted(
            (distance(query, vector), n)
            for n, vector in rows
            if n != query_id and len(vector) == len(query)
        )
        neighbours.update(
            (query_id, rank, n, score) for rank, (score, n) in enumerate(scored[:k], 1)
        )
    return neighbours


def compute_recall(actual, expected):
    return len({row[::2] for row in actual} & {row[::2] for row in expected}) / len(
        expected
    )


@pytest.fixture(scope="module")
def rows():
    return list(enumerate(random_clustered_points(4000).tolist()))


@pytest.fixture(scope="module")
def index(spark, rows):
    return build_index(
        create_vectors_df(spark, rows), n_partitions=32, sample_size=2000
    )


def test_graph_partitions_are_balanced_with_small_edge_cut():
    points = random_clustered_points(2001)
    neighbours = find_nearest_rows(points, points, 11)
    partition_ids = partition_graph(neighbours, 4, np.random.default_rng(0))
    assert set(np.bincount(partition_ids)) == {125, 126}
    assert np.mean(partition_ids[neighbours] != partition_ids[:, None]) < 0.15


def test_search_reaches_high_recall_with_few_probes(spark, rows, index):
    queries = create_vectors_df(spark, rows[::40])
    expected = reference_neighbours(rows[::40], rows)
    actual = bag(index.search(queries))
    assert (
        index.sizes.sum() == index.rows.count() == len(rows)
        and index.sizes.max() < 2 * index.sizes.mean()
    )
    assert index.router.n_probes <= 4 and len(actual) == len(expected)
    assert (
        index.recall(queries) == pytest.approx(compute_recall(actual, expected))
        and compute_recall(actual, expected) >= 0.95
    )
    assert all(
        score == distance(rows[query_id][1], rows[vec_id][1])
        for query_id, _, vec_id, score in actual
    )


def test_probing_all_partitions_is_exact_with_small_blocks(spark, rows, index):
    result_df = index.search(
        create_vectors_df(spark, rows[::80]), k=3, n_probes=32, block_rows=40
    )
    assert bag(result_df) == reference_neighbours(rows[::80], rows, k=3)


def test_search_probes_extra_partitions_to_return_k_rows(spark, rows, index):
    assert (
        index.search(create_vectors_df(spark, rows[:1]), k=700, n_probes=1).count()
        == 700
    )


def test_index_is_independent_of_input_partitioning(spark, rows, index):
    rebuilt_index = build_index(
        create_vectors_df(spark, rows[::-1]).repartition(3),
        n_partitions=32,
        sample_size=2000,
    )
    assert bag(rebuilt_index.rows.drop("embedding")) == bag(
        index.rows.drop("embedding")
    )


def test_tuning_selects_minimum_probes_for_target_recall(spark, rows, index):
    partition_by_id = dict(index.rows.select("vec_id", "partition").collect())
    expected = reference_neighbours(rows[::40], rows)
    probe_order = index.router.ranked(np.array([vector for _, vector in rows])).tolist()
    required_probes = np.array(
        [
            probe_order[query_id].index(partition_by_id[vec_id]) + 1
            for query_id, _, vec_id, _ in expected
        ]
    )
    router = index.tuned(
        create_vectors_df(spark, rows[::40]), target_recall=0.99
    ).router
    assert (
        np.mean(required_probes < router.n_probes)
        < 0.99
        <= np.mean(required_probes <= router.n_probes)
        == router.held_out_recall
    )
    assert index.recall_curve(create_vectors_df(spark, [])).tolist() == [1.0] * 32


def test_saved_index_includes_added_rows_and_prunes_partitions(
    spark, rows, index, tmp_path
):
    new_rows = [(9000, rows[0][1]), (9001, [1.0]), (9002, [3.0])]
    index.with_rows(create_vectors_df(spark, [*new_rows, (9003, None)])).save(
        str(tmp_path)
    )
    loaded_index = load_index(spark, str(tmp_path))
    assert (
        loaded_index.sizes.sum() == len(rows) + 1
        and loaded_index.router.n_probes == index.router.n_probes
    )
    result_df = loaded_index.search(
        create_vectors_df(spark, new_rows[:2]), k=1, n_probes=1
    )
    assert re.search(
        r"PartitionFilters: \[[^]]*partition#\d+ = \d+", get_executed_plan(result_df)
    )
    assert bag(result_df) == {(9000, 1, 0, 0.0): 1, (9001, 1, 9002, 2.0): 1}
    with pytest.raises(AnalysisException, match="PATH_ALREADY_EXISTS"):
        index.save(str(tmp_path))


def test_saved_empty_index_accepts_rows_and_returns_exact_results(
    spark, rows, tmp_path
):
    build_index(create_vectors_df(spark, [])).save(str(tmp_path))
    index = load_index(spark, str(tmp_path)).with_rows(
        create_vectors_df(spark, rows[:30])
    )
    assert bag(
        index.search(create_vectors_df(spark, rows[:2]))
    ) == reference_neighbours(rows[:2], rows[:30])


def test_ties_among_duplicate_vectors_resolve_to_smallest_id(spark):
    duplicate_outliers = [[1e8 + i % 7 * 1e-7, 1e8, *[0.0] * 10] for i in range(600)]
    rows = list(
        enumerate([*duplicate_outliers, *random_clustered_points(900).tolist()])
    )
    result_df = build_index(create_vectors_df(spark, rows)).search(
        create_vectors_df(spark, rows[:600:50])
    )
    assert bag(result_df) == reference_neighbours(rows[:600:50], rows)


def test_handles_edge_cases_and_empty_inputs(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    valid_rows = [
        (1, [1.0, 0.0]),
        (2, [0.0, 1.0]),
        (2, [0.0, 1.0]),
        (3, [0.0, -1.0]),
        (4, [1e200, 0.0]),
    ]
    valid_rows += [(5, [1.0] * 5000), (6, [2.0] * 5000), (7, [1.0])]
    df = create_vectors_df(
        spark, [*enumerate(invalid_vectors, 10), (None, [1.0, 1.0]), *valid_rows]
    )
    index = build_index(df)
    assert bag(index.search(df)) == reference_neighbours(
        dict(valid_rows).items(), valid_rows
    )
    assert (
        index.search(create_vectors_df(spark, [])).isEmpty()
        and build_index(create_vectors_df(spark, [])).search(df).isEmpty()
    )


@pytest.mark.parametrize("size", ["sf0.01", "sf0.1"])
def test_query_reaches_high_recall_on_sample_data(spark, data_dir, size):
    table = pq.read_table(data_dir / size / "embeddings.parquet")
    rows = dict(zip(table["vec_id"].to_pylist(), table["embedding"].to_pylist()))
    result_df = nearest_embeddings(spark, str(data_dir / size))
    actual = bag(result_df)
    expected = reference_neighbours(
        [row for row in rows.items() if row[0] % 100 == 0], rows.items()
    )
    assert result_df.dtypes == [
        ("query_id", "bigint"),
        ("rank", "int"),
        ("vec_id", "bigint"),
        ("score", "double"),
    ]
    assert {row[:2] for row in actual} == {
        row[:2] for row in expected
    } and compute_recall(actual, expected) >= 0.9
    assert all(
        score == distance(rows[query_id], rows[vec_id])
        for query_id, _, vec_id, score in actual
    )
