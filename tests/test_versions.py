"""Tests for operations across lake versions: small-file compaction, delivery withdrawal and change tracking."""

from dataclasses import replace
from unittest import mock

import pytest

from lakedock import (
    SPREADSHEET_FEED,
    Feed,
    ReconciliationError,
    change_rule,
    changes_since,
    clean_lake,
    compact_lake,
    ingest_batch,
    publish_rows,
    read_zone,
    replay_archive,
    start_ingest,
    withdraw,
    withdrawals,
)
from lakedock.cli import main
from lakedock.plans.manifest import Manifest
from lakedock.sources import storage, zones
from lakedock.sources.zones import Zone
from tests.support import (
    HEADER,
    bag,
    make_catalog_csv,
    list_data_files,
    write_file,
    stopping_at,
    timestamped_file_name,
)
from tests.test_replacement import ZONES, assert_lake_contains, create_raw_df

FAR_FUTURE = "2999-01-01"


@pytest.fixture
def lake(lake):
    return replace(lake, audit=None)


def get_active_files(spark, lake):
    return [set(read_zone(spark, lake, zone).inputFiles()) for zone in ZONES]


def test_failed_or_interrupted_compaction_preserves_records_and_committed_progress(
    spark, lake, monkeypatch
):
    monkeypatch.setattr(zones, "ROWS_PER_PART", 3)
    deliveries = {f"d{n}": [1, 2, 2] for n in range(4)}
    publish_rows(create_raw_df(spark, deliveries), lake)
    snapshot_df = read_zone(spark, lake, "valid")
    original_write = Zone.write

    with mock.patch.object(
        Zone,
        "write",
        lambda zone, df, version: original_write(zone, df.distinct(), version),
    ):
        with pytest.raises(ReconciliationError):
            compact_lake(spark, lake)
    with stopping_at(storage, "make_mark", 2):
        compact_lake(spark, lake, files_per_commit=4)
    assert list(map(len, get_active_files(spark, lake))) == [1, 4, 4]
    assert_lake_contains(spark, lake, deliveries)

    assert compact_lake(spark, lake) == (8, 2)
    assert compact_lake(spark, lake) == (0, 0)
    assert (
        snapshot_df.count() == 4 and changes_since(spark, lake, 1).deliveries.isEmpty()
    )
    # The index points to the compacted files, and cleanup removes the files they replaced.
    publish_rows(create_raw_df(spark, {"d2": [5]}), lake)
    assert clean_lake(spark, lake, FAR_FUTURE).filter("n_removed > 0").isEmpty()
    assert [len(list_data_files(getattr(lake, zone))) for zone in ZONES] == [2, 2, 1]
    assert len(Manifest(spark, lake).parts) == 14 and compact_lake(
        spark, lake, target_bytes=0
    ) == (0, 0)
    assert len(Manifest(spark, lake).parts) == 5
    assert_lake_contains(spark, lake, {**deliveries, "d2": [5]})


def test_compaction_respects_target_size_and_skips_large_files(
    spark, lake, monkeypatch
):
    assert compact_lake(spark, lake) == (0, 0)
    publish_rows(create_raw_df(spark, {"large": range(1, 200, 2)}), lake)
    (large_file,) = read_zone(spark, lake, "valid").inputFiles()
    monkeypatch.setattr(zones, "ROWS_PER_PART", 1)
    small_deliveries = {f"d{n}": [1] for n in range(7)}
    publish_rows(create_raw_df(spark, small_deliveries), lake)
    min_file_bytes = min(path.stat().st_size for path in list_data_files(lake.valid))
    assert compact_lake(spark, lake, target_bytes=3 * min_file_bytes) == (6, 2)
    valid_files = read_zone(spark, lake, "valid").inputFiles()
    assert len(valid_files) == 4 and large_file in valid_files
    assert_lake_contains(spark, lake, {**small_deliveries, "large": range(1, 200, 2)})


def test_streaming_ingest_compacts_periodically_and_preserves_text(
    spark, lake, tmp_path
):
    for batch_number in (1, 2):
        write_file(
            lake.ingress,
            f"shop/{batch_number}.csv",
            f'{HEADER}\n{batch_number}," two\n""lines"" ",,,,,x\n',
        )
        start_ingest(
            spark, lake, str(tmp_path / "checkpoint"), SPREADSHEET_FEED, compact_every=2
        ).awaitTermination()
    valid_df = read_zone(spark, lake, "valid", SPREADSHEET_FEED)
    assert len(valid_df.inputFiles()) == 1 and bag(valid_df.select("name")) == {
        (' two\n"lines" ',): 2
    }


def test_compaction_and_withdrawal_reject_mismatched_feed(spark, lake):
    publish_rows(create_raw_df(spark, {"a": [1], "b": [3]}), lake)
    with pytest.raises(ValueError, match="holds trimmed CSV"):
        compact_lake(spark, lake, SPREADSHEET_FEED)
    with pytest.raises(ValueError, match="feed has Parquet of image, other_columns"):
        withdraw(
            create_raw_df(spark, {"a": [1]}), lake, "recalled", Feed(columns=("image",))
        )
    assert_lake_contains(spark, lake, {"a": [1], "b": [3]})


def test_withdrawn_delivery_is_excluded_until_republished(spark, lake, tmp_path):
    withdrawn_file = timestamped_file_name(1)
    retained_file = timestamped_file_name(2)
    write_file(
        lake.ingress, f"shop/{withdrawn_file}", make_catalog_csv(("1", "x"), ("2", ""))
    )
    write_file(
        lake.ingress, f"shop/{retained_file}", make_catalog_csv(("3", "x"), ("4", ""))
    )
    ingest_batch(spark, lake)
    to_withdraw_df = create_raw_df(spark, {withdrawn_file: [1, 1], "unknown": [1]})
    with stopping_at(storage, "make_mark"):
        withdraw(to_withdraw_df, lake, "recalled")
    assert_lake_contains(spark, lake, {withdrawn_file: [1, 2], retained_file: [3, 4]})

    assert (
        main(
            [
                "withdraw",
                str(tmp_path / "lake"),
                "shop",
                withdrawn_file,
                "--reason",
                "recalled",
            ]
        )
        == 0
    )
    assert withdraw(to_withdraw_df, lake, "again") == 0
    assert replay_archive(spark, lake).filter("action != 'intact'").isEmpty()
    assert change_rule(spark, lake, "ids", ["image", "product_id"]) == 1
    assert bag(withdrawals(spark, lake)) == {("shop", withdrawn_file, "recalled", 2): 1}
    clean_lake(spark, lake, FAR_FUTURE)
    assert not any(
        withdrawn_file in path.read_text()
        for path in list_data_files(lake.valid) + list_data_files(lake.invalid)
    )
    assert_lake_contains(spark, lake, {retained_file: [3, 4]})

    publish_rows(create_raw_df(spark, {withdrawn_file: [7]}), lake)
    assert withdrawals(spark, lake).isEmpty()


def test_changes_since_syncs_replica_reading_only_changed_delivery_files(
    spark, lake, tmp_path, capsys
):
    assert changes_since(spark, lake).sides().isEmpty()
    publish_rows(
        create_raw_df(spark, {"same": [1, 2], "corrected": [3, 5], "recalled": [7]}),
        lake,
    )
    initial_changes = changes_since(spark, lake)
    publish_rows(create_raw_df(spark, {"corrected": [4], "new": [9, 9]}), lake)
    withdraw(create_raw_df(spark, {"recalled": [7]}), lake, "recalled")

    changes = changes_since(spark, lake, initial_changes.version)
    expected_states = [
        ("corrected", 2, "published"),
        ("new", 2, "published"),
        ("recalled", 3, "withdrawn"),
    ]
    assert sorted(bag(changes.deliveries.drop("source")).elements()) == expected_states
    scanned_files = [
        path for path in changes.records("valid").inputFiles() if "/valid/" in path
    ]
    assert len(scanned_files) == 1 < len(read_zone(spark, lake, "valid").inputFiles())
    replica_df = changes.applied_to(initial_changes.records("valid"), "valid")
    assert (
        bag(replica_df)
        == bag(changes.applied_to(replica_df, "valid"))
        == bag(read_zone(spark, lake, "valid"))
    )

    assert (
        main(["compact", str(tmp_path / "lake")])
        == main(["changes", str(tmp_path / "lake"), "--since", "2"])
        == 0
    )
    assert capsys.readouterr().out == "4\nshop\trecalled\t3\twithdrawn\n"
    with pytest.raises(ValueError, match="never had"):
        changes_since(spark, lake, Manifest(spark, lake).version + 1)
