"""Tests that compare sketch estimates and samples with exact results."""

import random
import re
from bisect import bisect_left, bisect_right
from collections import Counter, defaultdict
from decimal import Decimal

import pytest

from lakedock.reports import estimates
from lakedock.sources.tables import read_table
from tests.support import (
    CONTROL_AND_SPACE_CHARS,
    bag,
    make_raw_row,
    session_settings,
    write_tables,
)

# Force multiple scan tasks and some empty shuffle partitions.
MANY_TASKS_CONF = {
    "spark.sql.files.maxPartitionBytes": "200000",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}


@pytest.fixture(scope="module")
def large(spark, tmp_path_factory):
    """Write a multi-file table with high enough cardinality that every sketch has to approximate."""
    rng = random.Random(9)
    images = {"placeholder": 3000, " ": 130, "just enough": 121, "just too few": 59}
    images = [image for image, n in images.items() for _ in range(n)]
    images += [f"{i}.jpg" for i in range(60_000 - len(images))] + [None] * 9000
    rows = [
        make_raw_row(
            source=rng.choice("aab"),
            product_id=str(rng.randrange(10**6)),
            price=f"{rng.expovariate(0.01):.2f}",
            image=image,
        )
        for image in rng.sample(images, len(images))
    ]
    staging_dir = write_tables(tmp_path_factory.mktemp("large"), catalog_rows=rows)
    tables_dir = tmp_path_factory.mktemp("large")
    read_table(spark, staging_dir, "catalog_rows").repartition(4).write.parquet(
        str(tables_dir / "catalog_rows.parquet")
    )
    return str(tables_dir)


@pytest.fixture(params=["large", "awkward", "empty_tables"])
def tables(request):
    return request.getfixturevalue(request.param)


@pytest.fixture
def rows(spark, tables):
    rows = read_table(spark, tables, "catalog_rows").toArrow().to_pylist()
    return [
        {**row, "flag": "invalid" if row["image"] is None else "valid"} for row in rows
    ]


def test_approx_distinct_products_within_tolerance(spark, tables, rows):
    ids_by_group = defaultdict(list)
    for row in rows:
        for source in (row["source"], None):
            ids_by_group[source, row["flag"]].append(row["product_id"])
    results = estimates.approx_distinct_products(spark, tables).collect()
    assert Counter((row.source, row.flag, row.n_rows) for row in results) == Counter(
        (*k, len(v)) for k, v in ids_by_group.items()
    )
    for row in results:
        exact_count = len(set(ids_by_group[row.source, row.flag]) - {None})
        assert abs(row.n_products - exact_count) <= 0.03 * exact_count


def test_approx_price_quantiles_within_rank_tolerance(spark, tables, rows):
    prices_by_group = defaultdict(list)
    for row in rows:
        if re.fullmatch(
            r"[0-9]{1,10}(\.[0-9]{1,2})?",
            text := (row["price"] or "").strip(CONTROL_AND_SPACE_CHARS),
        ):
            prices_by_group[row["category"], row["flag"]].append(Decimal(text))
    results = estimates.approx_price_quantiles(spark, tables).collect()
    assert Counter((r.category, r.flag, r.n_prices) for r in results) == Counter(
        (*k, len(v)) for k, v in prices_by_group.items()
    )
    for row in results:
        sorted_prices = sorted(prices_by_group[row.category, row.flag])
        for quantile, price in ((0.1, row.p10), (0.5, row.p50), (0.9, row.p90)):
            min_rank = bisect_left(sorted_prices, price) + 1
            max_rank = bisect_right(sorted_prices, price)
            tolerance = 0.005 * len(sorted_prices) + 1
            assert (
                min_rank <= max_rank
                and min_rank - tolerance
                <= quantile * len(sorted_prices)
                <= max_rank + tolerance
            )


def test_frequent_images_within_tolerance(spark, tables, rows):
    exact_counts = Counter(row["image"] for row in rows if row["image"] is not None)
    with session_settings(spark, MANY_TASKS_CONF):
        estimated_counts = dict(estimates.frequent_images(spark, tables).collect())
    n_valid = exact_counts.total()
    assert {image for image, n in exact_counts.items() if n >= 0.002 * n_valid} <= set(
        estimated_counts
    )
    for image, n_rows in estimated_counts.items():
        assert (
            exact_counts[image] >= 0.001 * n_valid >= abs(n_rows - exact_counts[image])
        )


def test_reject_review_sample_is_stratified_by_source(spark, tables, rows):
    sample = estimates.reject_review_sample(spark, tables)
    sample_columns = sample.drop("n_invalid").columns
    invalid_rows = [
        tuple(row[name] for name in sample_columns)
        for row in rows
        if row["image"] is None
    ]
    invalid_counts = Counter(source for source, *_ in invalid_rows)
    sample = sample.collect()
    assert Counter(
        tuple(row[name] for name in sample_columns) for row in sample
    ) <= Counter(invalid_rows)
    assert Counter((row.source, row.n_invalid) for row in sample) == {
        (s, n): min(n, 20) for s, n in invalid_counts.items()
    }


@pytest.mark.parametrize("min_share", [0.00005, 0.000001])
def test_low_min_share_returns_all_qualifying_images(spark, tmp_path, min_share):
    rows = [make_raw_row(image=f"{i % 9000}.jpg") for i in range(18_000)]
    frequent_df = estimates.frequent_images(
        spark, write_tables(tmp_path, catalog_rows=rows), min_share
    )
    assert bag(frequent_df.select("n_rows")) == {(2,): 9000}
