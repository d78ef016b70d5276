"""Tests for replacing deliveries: what readers see after a job crashes, and which files are rewritten."""

from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest
from pyspark.sql.functions import collect_set, input_file_name

from lakedock import Feed, ingest_batch, publish_rows, read_zone
from lakedock.plans import manifest
from lakedock.plans.deliveries import write_raw_copy
from lakedock.plans.manifest import Transaction, Manifest
from lakedock.sources import storage, zones
from lakedock.sources.zones import Zone
from tests.support import (
    bag,
    make_catalog_csv,
    snapshot_files,
    create_df,
    get_executed_plan,
    write_file,
    make_raw_row,
    session_settings,
    sides,
    stopping_at,
    timestamped_file_name,
)

ZONES = ("raw", "valid", "invalid")

CRASH_POINTS = {
    "before any write": (Zone, "write", 1, False),
    "after the raw copy": (Zone, "write", 1, True),
    "between the sides": (Zone, "write", 3, False),
    "within the commit": (storage, "make_mark", 1, False),
    "after the commit": (storage, "make_mark", 1, True),
}


@pytest.fixture
def lake(lake):
    return replace(lake, audit=None)


def create_raw_df(spark, deliveries):
    """Build a raw DataFrame from a mapping of file names to product IDs. Only odd IDs have an image."""
    rows = (
        make_raw_row(file_name=name, product_id=str(n), image="x" if n % 2 else None)
        for name, n in pairs(deliveries)
    )
    return create_df(spark, rows, "catalog_rows").coalesce(1)


def pairs(deliveries):
    return [
        (name, product_id)
        for name, product_ids in deliveries.items()
        for product_id in product_ids
    ]


def assert_lake_contains(spark, lake, deliveries):
    expected = Counter(
        ("shop", name, str(n), "valid" if n % 2 else "invalid")
        for name, n in pairs(deliveries)
    )
    assert sides(spark, lake) == expected
    raw_df = read_zone(spark, lake, "raw").select("source", "file_name", "product_id")
    assert bag(raw_df) == Counter(row[:3] for row in expected.elements())


def get_deliveries_per_file(spark, lake):
    """Map each active data file to the deliveries it contains by scanning the files themselves."""
    deliveries_by_path = {}
    for zone in ZONES:
        zone_df = read_zone(spark, lake, zone).select(
            input_file_name().alias("path"), "file_name"
        )
        deliveries_by_path |= {
            path: set(names)
            for path, names in zone_df.groupBy("path")
            .agg(collect_set("file_name"))
            .collect()
        }
    return deliveries_by_path


def test_replacement_is_atomic_across_crashes_and_subsequent_jobs(spark, lake):
    deliveries = {"a": [1, 2, 2], "b": [3, 4]}
    publish_rows(create_raw_df(spark, deliveries), lake)
    for index, (step, crash_point) in enumerate(CRASH_POINTS.items()):
        with stopping_at(*crash_point):
            publish_rows(create_raw_df(spark, {"a": [11, 12]}), lake)
        if step == "after the commit":
            deliveries["a"] = [11, 12]
        assert_lake_contains(spark, lake, deliveries)

        if index % 2:
            deliveries[timestamped_file_name(index)] = [5]
            write_file(
                lake.ingress,
                f"shop/{timestamped_file_name(index)}",
                make_catalog_csv(("5", "x")),
            )
            ingest_batch(spark, lake)
        else:
            deliveries["b"] = [index, 7]
            publish_rows(create_raw_df(spark, {"b": deliveries["b"]}), lake)
        assert_lake_contains(spark, lake, deliveries)


@pytest.mark.parametrize("broadcast", [True, False])
def test_replacement_rewrites_only_files_containing_the_delivery(
    spark, lake, monkeypatch, broadcast
):
    monkeypatch.setattr(zones, "ROWS_PER_PART", 5)
    # The delivery being replaced spans two part files and has no invalid rows in the second.
    deliveries = {**{f"d{n:02}": [1, 2] for n in range(12)}, "d04": [1, 2, 3]}
    publish_rows(create_raw_df(spark, deliveries), lake)
    files_before = get_deliveries_per_file(spark, lake)
    snapshot = snapshot_files(lake.raw, lake.valid, lake.invalid)
    affected_files = {path for path, names in files_before.items() if "d04" in names}
    assert (len(affected_files), len(files_before)) == (5, 15)
    target_df = create_raw_df(spark, {"d04": [1]})
    scanned_files = {
        path
        for zone in ZONES
        for path in read_zone(spark, lake, zone, deliveries=target_df).inputFiles()
    }
    assert scanned_files & files_before.keys() == affected_files

    monkeypatch.setattr(manifest, "_MAX_BROADCAST_BYTES", 2**20 * broadcast)
    with session_settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}):
        publish_rows(create_raw_df(spark, {"d04": [9]}), lake)
    assert (
        files_before.keys() - get_deliveries_per_file(spark, lake).keys()
        == affected_files
    )
    assert (
        snapshot.items() <= snapshot_files(lake.raw, lake.valid, lake.invalid).items()
    )

    # The index still resolves a co-located delivery whose rows were copied during the rewrite.
    publish_rows(create_raw_df(spark, {"d05": [8]}), lake)
    assert_lake_contains(spark, lake, {**deliveries, "d04": [9], "d05": [8]})


def test_batch_ingestion_does_not_shuffle_or_sort_rows(spark, lake):
    write_file(
        lake.ingress,
        f"shop/{timestamped_file_name(1)}",
        make_catalog_csv(("1", "x"), ("2", "")),
    )
    with mock.patch.object(
        Zone, "write", autospec=True, side_effect=Zone.write
    ) as mock_write:
        ingest_batch(spark, lake)
    plans = [
        get_executed_plan(call.args[1]).replace("BroadcastExchange", "")
        for call in mock_write.call_args_list
    ]
    assert len(plans) == 3 and not any(
        node in plan for plan in plans for node in ("Exchange", "Sort", "InArrow")
    )


def test_correction_preserves_file_metadata_and_requires_feed_columns(spark, lake):
    content = make_catalog_csv(("1", "x"), ("2", ""))
    write_file(lake.ingress, f"shop/{timestamped_file_name(1)}", content)
    ingest_batch(spark, lake)
    corrected_df = read_zone(spark, lake, "raw").fillna("found.jpg", ["image"])
    with pytest.raises(ValueError, match="price"):
        publish_rows(corrected_df.drop("price"), lake)
    publish_rows(corrected_df, lake)
    (entry,) = Manifest(spark, lake).deliveries().collect()
    assert (entry.n_bytes, entry.batch, entry.n_valid, entry.n_invalid) == (
        len(content),
        1,
        2,
        0,
    )
    assert (
        entry.delivered_at == entry.modified_at
        and Path(lake.archive, "shop", timestamped_file_name(1)).read_text() == content
    )


def test_stale_transaction_cannot_write_or_commit(spark, lake):
    stale_transaction = Transaction(Manifest(spark, lake))
    publish_rows(create_raw_df(spark, {"a": [1]}), lake)
    with pytest.raises(RuntimeError, match="Another job"):
        write_raw_copy(
            stale_transaction,
            lake.zones(Feed())["raw"],
            create_raw_df(spark, {"b": [2]}),
        )
    with pytest.raises(RuntimeError, match="Another job"):
        stale_transaction.commit()
    assert_lake_contains(spark, lake, {"a": [1]})
