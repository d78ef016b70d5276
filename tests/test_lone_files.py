"""Tests for single files whose names make Spark skip them, fail, or infer the wrong compression codec."""

import gzip
from dataclasses import replace
from pathlib import Path

import pytest

from lakedock import convert, ingest_file, read_csv, read_delivery
from lakedock.plans.single_file import read_file_split
from tests.support import bag, make_catalog_csv, listing, get_executed_plan, write_file

EDGE_CASE_CSV = (
    '﻿Id,,id,a.b,"x,y"\r\n1, a ,"q\\"",,"u,v"\n \n2\r3,,,,,cut\nId,,id\n'
    + "4,é,,,z\n" * 40
)


def test_hidden_file_is_read_in_blocks_and_matches_native_reader(spark, tmp_path):
    visible_path = str(write_file(tmp_path, "plain.csv", EDGE_CASE_CSV))
    assert "InArrow" not in get_executed_plan(read_delivery(spark, visible_path))
    actual_df = read_delivery(
        spark, str(write_file(tmp_path, "_plain.csv", EDGE_CASE_CSV)), 32
    )
    expected_df = read_csv(spark, visible_path)
    assert actual_df.dtypes == expected_df.dtypes and bag(actual_df) == bag(expected_df)
    assert actual_df.selectExpr("spark_partition_id()").distinct().count() > 1


@pytest.mark.parametrize(
    ("name", "stored"),
    [
        ("_old.csv", bytes),
        (".hid.csv", bytes),
        ("at 10:30.csv", bytes),
        ("plain.gz", bytes),
        ("gz.csv", gzip.compress),
    ],
)
def test_file_is_ingested_once_regardless_of_name(spark, lake, name, stored):
    lake = replace(lake, audit=None)
    content = stored(make_catalog_csv(("1", "x"), ("2", "")).encode())
    write_file(lake.ingress, name, content)
    assert ingest_file(spark, lake, "shop", name).n_rows == {
        "raw": 2,
        "valid": 1,
        "invalid": 1,
    }
    published_df = read_file_split(spark, lake, "shop", name).select(
        "product_id", "flag"
    )
    assert bag(published_df) == {("1", "valid"): 1, ("2", "invalid"): 1}
    assert Path(lake.archive, "shop", name).read_bytes() == content and not listing(
        lake.ingress
    )
    assert ingest_file(spark, lake, "shop", name).status == "skipped"


# The second case is a deliberately truncated gzip file.
@pytest.mark.parametrize(
    "content", [b"", gzip.compress(EDGE_CASE_CSV.encode())[:-20]], ids=["empty", "cut"]
)
def test_unreadable_file_fails_before_any_write(spark, tmp_path, content):
    with pytest.raises(OSError, match="Cannot read"):
        convert(
            spark,
            str(write_file(tmp_path, "_bad.csv", content)),
            str(tmp_path / "copy"),
        )
    assert listing(tmp_path) == {"_bad.csv"}
