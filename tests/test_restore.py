"""Tests for time travel reads and for restoring a lake to an earlier version."""

from dataclasses import replace

import pytest
from pyspark.sql.functions import collect_list, sort_array

from lakedock import (
    changes_since,
    clean_lake,
    compact_lake,
    lake_versions,
    publish_rows,
    read_sides,
    read_zone,
    restore_lake,
    withdrawals,
)
from lakedock.cli import main
from lakedock.sources import storage, zones
from lakedock.sources.merged_table import MergedTable
from tests.support import bag, snapshot_files, stopping_at
from tests.test_replacement import assert_lake_contains, create_raw_df


@pytest.fixture
def lake(lake):
    return replace(lake, audit=None)


def test_restore_is_metadata_only_crash_safe_and_reversible(spark, lake, tmp_path):
    good_deliveries = {"same": [1, 2], "spoiled": [3, 5]}
    bad_deliveries = {"spoiled": [4], "new": [9, 9]}
    publish_rows(create_raw_df(spark, good_deliveries), lake)
    v1_rows = bag(read_sides(spark, lake))
    publish_rows(create_raw_df(spark, bad_deliveries), lake)
    assert bag(read_sides(spark, lake, version=1)) == v1_rows
    assert (
        read_zone(
            spark,
            lake,
            "valid",
            deliveries=create_raw_df(spark, {"spoiled": [1]}),
            version=1,
        ).count()
        == 2
    )

    files_before = snapshot_files(lake.raw, lake.valid, lake.invalid)
    with stopping_at(storage, "make_mark"):
        restore_lake(spark, lake, 1)
    assert_lake_contains(spark, lake, good_deliveries | bad_deliveries)
    assert [restore_lake(spark, lake, 1) for _ in range(2)] == [2, 0]
    assert_lake_contains(spark, lake, good_deliveries)
    assert snapshot_files(lake.raw, lake.valid, lake.invalid) == files_before
    changes_df = changes_since(spark, lake, 2).deliveries.drop("source")
    assert bag(changes_df) == {
        ("spoiled", 3, "published"): 1,
        ("new", 3, "withdrawn"): 1,
    }

    assert main(["restore", str(tmp_path / "lake"), "2"]) == 0
    assert_lake_contains(spark, lake, good_deliveries | bad_deliveries)
    assert withdrawals(spark, lake).isEmpty()


def test_cleanup_keeps_restored_files_and_purged_versions_are_rejected(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(zones, "ROWS_PER_PART", 2)
    deliveries = {"a": [1, 2], "b": [3, 4]}
    publish_rows(create_raw_df(spark, deliveries), lake)
    assert compact_lake(spark, lake) == (6, 3)
    assert restore_lake(spark, lake, 1) == 0
    # The index points to the restored files again.
    publish_rows(create_raw_df(spark, {"b": [5]}), lake)
    clean_lake(spark, lake, "2999-01-01")

    versions = [
        (info.version, info.n_files, info.is_whole)
        for info in lake_versions(spark, lake)
    ]
    assert versions == [(1, 6, False), (2, 3, False), (3, 6, False), (4, 5, True)]
    with pytest.raises(FileNotFoundError, match="version 1"):
        read_sides(spark, lake, version=1)
    with pytest.raises(FileNotFoundError, match="version 2"):
        restore_lake(spark, lake, 2)
    with pytest.raises(ValueError, match="from 0 to 4"):
        restore_lake(spark, lake, 5)
    assert_lake_contains(spark, lake, {**deliveries, "b": [5]})


def test_retained_versions_survive_compaction_and_directory_reuse(spark, tmp_path):
    table = MergedTable(
        str(tmp_path / "table"),
        "id bigint",
        lambda df: df.distinct(),
        fan_in=2,
        grace=2,
    )
    batch_count_by_version = {}
    for batch_id in range(5):
        previous_version = table.n_writes(spark)
        table.merge(spark.range(batch_id, batch_id + 1, numPartitions=1))
        batch_count_by_version |= dict.fromkeys(
            range(previous_version + 1, table.n_writes(spark) + 1), batch_id + 1
        )
    retained_versions = table.kept_states(spark)
    for version in retained_versions:
        ids = (
            table.unfolded(spark, version)
            .rows.agg(sort_array(collect_list("id")))
            .first()[0]
        )
        assert ids == list(range(batch_count_by_version[version]))
    with pytest.raises(ValueError, match="has the versions"):
        table.unfolded(spark, retained_versions[0] - 1)
