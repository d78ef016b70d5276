"""Tests for interrupting and retrying archive replay, cleanup and quarantine release. All failures are simulated."""

import gzip
import os
import shutil
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException

from lakedock import (
    change_rule,
    clean_lake,
    ingest_batch,
    publish_rows,
    read_sides,
    read_zone,
    replay_archive,
    roll_back,
    session,
    stale_work_folders,
)
from lakedock.operators.batches import BatchLimits
from lakedock.plans import quarantine
from lakedock.plans.deliveries import count_records_by_zone
from lakedock.plans.manifest import Manifest
from lakedock.plans.validation import evaluate_deliveries
from lakedock.session import materialize
from lakedock.sources.zones import Zone
from tests.support import (
    bag,
    make_catalog_csv,
    list_data_files,
    snapshot_files,
    create_df,
    write_file,
    make_raw_row,
    session_settings,
    sides,
    stopping_at,
    timestamped_file_name,
    with_unreachable_folder,
)


def lake_files_contain(lake, text):
    return any(
        text in content
        for _, content in snapshot_files(lake.raw, lake.valid, lake.invalid).values()
    )


def test_replay_restores_missing_records_without_duplicates(spark, lake):
    for source in ("lost", "kept"):
        write_file(
            lake.ingress,
            f"{source}/{timestamped_file_name(1)}",
            make_catalog_csv(("1", "a.jpg"), ("1", "a.jpg"), ("2", "")),
        )
    ingest_batch(spark, lake)
    published_rows = bag(read_sides(spark, lake))
    raw_snapshot = snapshot_files(lake.raw)
    for path in list_data_files(lake.valid):
        path.with_name(f".{path.name}.crc").unlink()
        path.write_text(
            path.read_text().replace(
                f"1,,,,,,a.jpg,lost,{timestamped_file_name(1)}\n", "", 1
            )
        )
    write_file(lake.archive, "kept/notes.txt", "id,photo\n")
    write_file(lake.archive, "kept/cut.gz", gzip.compress(b"image\nb.jpg\n")[:-4])
    for file_name in ("_old.csv", ".hid.csv", "plain.csv.gz"):
        write_file(lake.archive, f"by hand/{file_name}", "image\nb.jpg\n")
    archive_snapshot = snapshot_files(lake.archive)

    with stopping_at(Manifest, "commit"):
        replay_archive(spark, lake)
    assert bag(
        replay_archive(spark, lake, limits=BatchLimits(n_files=3)).drop("file_name")
    ) == {
        ("lost", "rebuilt", 1, 3, 2, 1): 1,
        ("kept", "intact", 0, 3, 2, 1): 1,
        ("kept", "unusable", 0, 0, 0, 0): 2,
        ("by hand", "rebuilt", 2, 1, 1, 0): 3,
    }
    assert bag(read_sides(spark, lake).filter("source != 'by hand'")) == published_rows
    assert raw_snapshot.items() < snapshot_files(
        lake.raw
    ).items() and archive_snapshot == snapshot_files(lake.archive)


def test_missing_zone_fails_reads_and_replay_respects_rules_and_corrections(
    spark, lake
):
    for source in ("changed", "corrected"):
        write_file(
            lake.ingress,
            f"{source}/{timestamped_file_name(1)}",
            make_catalog_csv(("1", "a.jpg"), ("2", "")),
        )
    ingest_batch(spark, lake)
    change_rule(spark, lake, "priced", ["price"])
    publish_rows(
        create_df(
            spark,
            [
                make_raw_row(
                    source="corrected", file_name=timestamped_file_name(1), image="x"
                )
            ],
            "catalog_rows",
        ),
        lake,
    )
    published_rows = sides(spark, lake)
    shutil.rmtree(lake.invalid)
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        read_sides(spark, lake)

    assert bag(replay_archive(spark, lake).drop("file_name")) == {
        ("changed", "rebuilt", 2, 2, 0, 2): 1,
        ("corrected", "intact", 0, 1, 1, 0): 1,
    }
    assert (
        sides(spark, lake) == published_rows and roll_back(spark, lake, "priced") == 1
    )


@pytest.fixture
def stopped_lake(spark, lake):
    """A lake with one completed ingest and one that failed before writing its invalid zone, backdated to 2001."""
    write_file(
        lake.ingress,
        f"done/{timestamped_file_name(1)}",
        make_catalog_csv(("1", "a.jpg"), ("2", "")),
    )
    ingest_batch(spark, lake)
    write_file(
        lake.ingress,
        f"stopped/{timestamped_file_name(1)}",
        make_catalog_csv(("3", "leftover.jpg"), ("4", "")),
    )
    with pytest.raises(Exception, match="offline"):
        ingest_batch(spark, with_unreachable_folder(lake, "invalid"))
    for path in [*list_data_files(lake.raw), *list_data_files(lake.valid)]:
        os.utime(path, (1e9, 1e9))
    return lake


def run_clean_lake(spark, lake, cutoff):
    return bag(clean_lake(spark, lake, cutoff).drop("file_name"))


def test_cleanup_removes_only_expired_uncommitted_records(spark, stopped_lake):
    lake = stopped_lake
    completed_report = {("done", "complete", 2, 1, 1, 0, 0): 1}
    files_before = snapshot_files(lake.ingress, lake.archive, lake.audit)
    assert run_clean_lake(spark, lake, "2001-01-01") == {
        **completed_report,
        ("stopped", "recent", 2, 1, 0, 0, 0): 1,
    }
    assert sides(spark, lake).total() == 2
    with stopping_at(Manifest, "commit"):
        clean_lake(spark, lake, "2002-01-01")
    assert run_clean_lake(spark, lake, "2002-01-01") == {
        **completed_report,
        ("stopped", "removed", 0, 0, 0, 0, 3): 1,
    }
    assert run_clean_lake(spark, lake, "2002-01-01") == completed_report
    assert (
        not lake_files_contain(lake, b"leftover")
        and snapshot_files(lake.ingress, lake.archive, lake.audit) == files_before
    )


def test_cleanup_retry_preserves_records_ingested_after_interruption(
    spark, stopped_lake
):
    with stopping_at(Manifest, "commit", call=2):
        clean_lake(spark, stopped_lake, "2002-01-01")
    assert ingest_batch(spark, stopped_lake).n_ingested == 1
    published_rows = sides(spark, stopped_lake)
    assert run_clean_lake(spark, stopped_lake, "2002-01-01") == {
        ("done", "complete", 2, 1, 1, 0, 0): 1,
        ("stopped", "complete", 2, 1, 1, 0, 3): 1,
    }
    assert sides(spark, stopped_lake) == published_rows and published_rows.total() == 4


def test_interrupted_cleanup_retains_recent_uncommitted_records_in_partially_expired_file(
    spark, lake
):
    delivery_times = {"old": datetime(2024, 2, 29), "new": datetime(2024, 3, 1)}
    rows = [
        make_raw_row(source=source, image=f"{source}.jpg", delivered_at=time)
        for source, time in delivery_times.items()
    ]
    with stopping_at(Manifest, "commit"):
        publish_rows(create_df(spark, rows, "catalog_rows").coalesce(1), lake)
    for interruption in (
        stopping_at(Manifest, "commit", call=2),
        stopping_at(Zone, "vacate"),
    ):
        with interruption:
            clean_lake(spark, lake, "2024-03-01")
    assert run_clean_lake(spark, lake, "2024-03-01") == {
        ("new", "recent", 1, 1, 0, 0, 0): 1
    }
    assert (
        lake_files_contain(lake, b"new.jpg")
        and not lake_files_contain(lake, b"old.jpg")
        and not sides(spark, lake)
    )


def test_cleanup_retains_superseded_files_for_active_readers_until_cutoff(spark, lake):
    rows = [make_raw_row(file_name=name, image=f"first {name}") for name in "ab"]
    publish_rows(create_df(spark, rows, "catalog_rows"), lake)
    snapshot_df = read_sides(spark, lake).select("image")
    publish_rows(
        create_df(
            spark, [make_raw_row(file_name="a", image="second a")], "catalog_rows"
        ),
        lake,
    )
    clean_lake(spark, lake, "2001-01-01")
    assert bag(snapshot_df) == {("first a",): 1, ("first b",): 1}
    clean_lake(spark, lake, "2999-01-01")
    assert not lake_files_contain(lake, b"first a")
    assert bag(spark.read.csv(lake.valid, header=True).select("image")) == {
        ("second a",): 1,
        ("first b",): 1,
    }


def test_stale_work_folders_are_reported_but_not_deleted(spark, tmp_path):
    stale_dir, active_dir = (f"scratch-{digit * 32}" for digit in "01")
    for path in (
        f"{stale_dir}/guard/part-0",
        f"{stale_dir}/part-1",
        f"{active_dir}/part-0",
        "not ours/part-0",
    ):
        os.utime(write_file(tmp_path, path, "12345"), (1e9, 1e9))
    write_file(tmp_path, f"{active_dir}/part-1", "")
    with session_settings(
        spark, {"spark.sql.legacy.setCommandRejectsSparkCoreConfs": "false"}
    ):
        with session_settings(spark, {session.CHECKPOINT_DIR_KEY: str(tmp_path)}):
            stale_report = bag(
                stale_work_folders(spark, "2002-01-01").drop("modified_at")
            )
    assert (
        stale_report == {(f"file:{tmp_path / stale_dir}", 10): 1}
        and Path(tmp_path, stale_dir, "part-1").exists()
    )


def test_quarantine_release_is_idempotent_after_interruption(spark, lake):
    images = {
        "passed": ["x", "x", "x", None],
        "released": ["x", None],
        "held": [None, None, "x"],
    }
    raw_df = create_df(
        spark,
        [
            make_raw_row(file_name=name, image=image)
            for name in images
            for image in images[name]
        ],
        "catalog_rows",
    )

    def create_limits_df(max_invalid_ratio):
        return create_df(spark, [("shop", max_invalid_ratio)], "revised_limits")

    quarantine.publish_or_quarantine(
        raw_df,
        materialize(evaluate_deliveries(raw_df, create_limits_df(0.25)), "verdicts"),
        lake,
    )
    with pytest.raises(Exception, match="offline"):
        quarantine.release(
            create_limits_df(0.5), with_unreachable_folder(lake, "invalid")
        )
    assert (
        read_zone(spark, lake, "quarantine").count() == 5
        and sides(spark, lake).total() == 4
    )
    with stopping_at(Manifest, "commit", after=True):
        quarantine.release(create_limits_df(0.5), lake)
    assert quarantine.release(create_limits_df(0.5), lake) == 0
    counts_df = count_records_by_zone(spark, lake).select(
        "file_name", "n_valid", "n_invalid"
    )
    assert bag(counts_df) == {("passed", 3, 1): 1, ("released", 1, 1): 1}
    quarantined_df = read_zone(spark, lake, "quarantine").select(
        "file_name", "delivered_at"
    )
    assert bag(quarantined_df) == {("held", datetime(2024, 1, 1)): 3}
