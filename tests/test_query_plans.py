"""Tests for the physical plan properties that the jobs rely on to scale."""

import inspect
import re

import pytest

from lakedock import Feed
from lakedock.operators import sampling
from lakedock.queries import get_table_queries
from lakedock.reports import estimates, history, quality, raw_zone
from lakedock.sources.feeds import scan_feed_rows
from lakedock.sources.files import inspect_files, list_files
from lakedock.sources.tables import read_table
from tests.support import make_catalog_csv, get_executed_plan, write_file

REPORT_NAMES = sorted(
    name
    for name, query in get_table_queries().items()
    if "output" not in inspect.signature(query).parameters
)


@pytest.mark.parametrize(
    ("query", "pushed"),
    [(raw_zone.filter_valid, "IsNotNull"), (raw_zone.filter_invalid, "IsNull")],
)
def test_image_filter_is_pushed_down_to_scan(spark, sample_tables, query, pushed):
    plan = get_executed_plan(query(spark, sample_tables))
    assert f"PushedFilters: [{pushed}(image)]" in plan
    assert "Exchange" not in plan


def test_row_counts_scans_one_column_once(spark, sample_tables):
    assert re.findall(
        r"ReadSchema: (\S+)",
        get_executed_plan(raw_zone.row_counts(spark, sample_tables)),
    ) == ["struct<image:string>"]


@pytest.mark.parametrize(
    "query", [quality.worst_brands, estimates.reject_review_sample]
)
def test_top_n_limit_is_applied_before_shuffle(
    spark, sample_tables, query, monkeypatch
):
    # Disable materialization so the sampling step appears in the query plan.
    monkeypatch.setattr(sampling, "materialize", lambda df, purpose: df)
    assert re.search(
        r"WindowGroupLimit .*Partial", get_executed_plan(query(spark, sample_tables))
    )


def test_sampling_shuffles_payload_of_selected_rows_only(spark, sample_tables):
    plan = get_executed_plan(estimates.reject_review_sample(spark, sample_tables))
    assert re.search(r"BroadcastHashJoin .*LeftSemi", plan)
    assert plan.count("Exchange hashpartitioning") == 2


def test_products_are_split_into_blocks_only_when_skewed(spark, sample_tables):
    df = read_table(spark, sample_tables, "catalog_rows")
    unskewed_plan = get_executed_plan(history.build_image_periods(df))
    assert (
        unskewed_plan.count("FileScan"),
        unskewed_plan.count("Exchange"),
        unskewed_plan.count("Join"),
    ) == (1, 2, 0)
    assert "Join" in get_executed_plan(history.build_image_periods(df, crowded_rows=3))


@pytest.mark.parametrize("name", REPORT_NAMES)
def test_reports_avoid_python_udfs_and_cartesian_or_nested_loop_joins(
    spark, awkward, name
):
    plan = get_executed_plan(get_table_queries()[name](spark, awkward))
    assert not re.search("Python|InArrow|InPandas|Cartesian|NestedLoop", plan)


def test_files_with_same_column_count_and_different_headers_share_one_scan_without_shuffle(
    spark, tmp_path
):
    write_file(tmp_path, "a/1.csv", make_catalog_csv(("1", "x")))
    write_file(tmp_path, "b/2.csv", "image,a,b,c,d,e,f\nx,A\n")
    files_df = spark.createDataFrame(
        inspect_files(list_files(spark, str(tmp_path))).toArrow()
    )
    plan = get_executed_plan(scan_feed_rows(files_df, Feed(), lambda df: df).result)
    assert plan.count("FileScan csv") == 1
    assert "Exchange hashpartitioning" not in plan and "Python" not in plan
