"""Tests for streaming queries using out-of-order micro-batches, restarts and batch replay."""

import os
import random
import time
from collections import Counter, defaultdict
from dataclasses import replace
from datetime import timedelta
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql.functions import max_by

from lakedock import session, start_ingest
from lakedock.catalog import CATALOG_COLUMNS, RAW_COLUMNS
from lakedock.plans import batch
from lakedock.plans.deliveries import read_sides
from lakedock.plans.run import read_audit
from lakedock.sources.tables import SCHEMAS
from lakedock.streaming import counts, live_catalog, notices, run_monitor
from lakedock.streaming.runner import read_table_stream
from tests.awkward_tables import generate_edge_case_tables
from tests.support import (
    HEADER,
    create_arrow_table,
    bag,
    make_catalog_csv,
    snapshot_files,
    create_df,
    write_file,
    with_unreachable_folder,
)

TABLES = generate_edge_case_tables(seed=11)
ROWS = [dict(zip(RAW_COLUMNS, row)) for row in TABLES["catalog_rows"]]
PRODUCT_ROWS = [row for row in ROWS if row["product_id"] is not None]


def remove_last_commit(checkpoint):
    """Delete the latest checkpoint commit to simulate a crash between a batch's writes and its commit."""
    last_batch_id = max(
        path.name for path in Path(checkpoint, "commits").glob("[0-9]*")
    )
    for path in Path(checkpoint, "commits").glob(f"*{last_batch_id}*"):
        path.unlink()


def feed(spark, tmp_path, table, start_query, after_each=lambda output: None):
    landing, output, checkpoint = (
        str(tmp_path / name) for name in ("landing", "output", "checkpoint")
    )
    rows = random.Random(1).sample(TABLES[table], len(TABLES[table]))
    os.makedirs(landing)

    def write_input_file(part):
        path = f"{landing}/{part}.parquet"
        pq.write_table(create_arrow_table(rows[part::3], SCHEMAS[table]), path)
        return path

    def process_available_files():
        start_query(
            read_table_stream(spark, landing, table, max_files_per_batch=1),
            output,
            checkpoint,
        ).awaitTermination()
        after_each(output)

    write_input_file(0)
    write_input_file(1)
    process_available_files()
    remove_last_commit(checkpoint)
    os.utime(write_input_file(2), (1e9, 1e9))
    process_available_files()
    return output


def test_hourly_counts(spark, tmp_path):
    hourly_images = defaultdict(list)
    for row in ROWS:
        hourly_images[
            row["source"],
            row["delivered_at"].replace(minute=0, second=0, microsecond=0),
        ].append(row["image"])
    expected = Counter(
        (*key, len(images), len(images) - images.count(None), images.count(None))
        for key, images in hourly_images.items()
    )
    output = feed(spark, tmp_path, "catalog_rows", counts.start_hourly_counts)
    assert bag(counts.hourly_counts_table(output).read(spark)) == expected


def test_rule_violations(spark, tmp_path):
    rules = {
        source: columns
        for source, _, columns in TABLES["feed_rules"]
        if columns is not None
    }
    expected = Counter()
    for source in {row["source"] for row in ROWS}:
        source_rows = [row for row in ROWS if row["source"] == source]
        for column in {
            name.lower() for name in rules.get(source, ["image"]) if name
        } & set(CATALOG_COLUMNS):
            expected[
                source,
                column,
                len(source_rows),
                sum(row[column] is None for row in source_rows),
            ] = 1

    def start_query(stream_df, *paths):
        return counts.start_rule_violations(
            stream_df, create_df(spark, TABLES["feed_rules"], "feed_rules"), *paths
        )

    assert (
        bag(
            counts.rule_violations_table(
                feed(spark, tmp_path, "catalog_rows", start_query)
            ).read(spark)
        )
        == expected
    )


def test_live_catalog(spark, tmp_path):
    sort_columns = (
        "delivered_at",
        "image",
        "file_name",
        "name",
        "brand",
        "category",
        "size",
        "price",
    )
    sorted_rows = sorted(
        PRODUCT_ROWS,
        key=lambda row: [(row[name] is not None, row[name]) for name in sort_columns],
    )
    latest_by_key = {(row["source"], row["product_id"]): row for row in sorted_rows}
    expected = Counter(
        tuple(row.values())
        for row in latest_by_key.values()
        if row["image"] is not None
    )
    assert len(expected) < len(latest_by_key)
    output = feed(spark, tmp_path, "catalog_rows", live_catalog.start_live_catalog)
    assert bag(live_catalog.read_live_catalog(spark, output)) == expected


def test_notices_are_issued_once_and_never_rewritten(spark, tmp_path):
    expected = {
        (row["source"], row["product_id"], row["delivered_at"].date())
        for row in PRODUCT_ROWS
        if row["image"] is None
    }
    snapshots = []

    def capture_snapshot(output):
        snapshots.append(
            {
                path: state
                for path, state in snapshot_files(output).items()
                if "_SUCCESS" not in path.name
            }
        )

    output = feed(
        spark, tmp_path, "catalog_rows", notices.start_reject_notices, capture_snapshot
    )
    assert bag(notices.read_notices(spark, output)) == Counter(expected)
    assert snapshots[0].items() < snapshots[1].items()


def test_run_monitor(spark, tmp_path):
    events_by_attempt = defaultdict(list)
    for *attempt_key, stage, status, _, _, logged_at in TABLES["run_events"]:
        events_by_attempt[tuple(attempt_key)].append((stage, status, logged_at))
    now = max(event[-1] for event in TABLES["run_events"])
    expected = Counter()
    for attempt_key, events in events_by_attempt.items():
        _, statuses, times = zip(*events)
        stages_ok = {stage for stage, status, _ in events if status == "ok"}
        states = {
            "completed": "archive" in stages_ok,
            "failed": "failed" in statuses,
            "skipped": "skipped" in statuses,
            "stalled": now - max(times) > timedelta(hours=1),
            "running": True,
        }
        expected[
            (
                *attempt_key,
                min(times),
                max(times),
                next(name for name in states if states[name]),
                len(stages_ok),
            )
        ] = 1
    output = feed(spark, tmp_path, "run_events", run_monitor.start_run_monitor)
    assert bag(run_monitor.read_attempt_states(spark, output)) == expected


def test_processed_files_can_be_archived_from_landing_folder(spark, tmp_path):
    landing, output, archive = (
        str(tmp_path / name) for name in ("landing", "output", "done")
    )
    os.makedirs(landing)
    for part in range(3):
        pq.write_table(
            create_arrow_table(TABLES["run_events"][part::3], SCHEMAS["run_events"]),
            f"{landing}/{part}.parquet",
        )
    events_df = read_table_stream(
        spark, landing, "run_events", max_files_per_batch=1, move_to=archive
    )
    run_monitor.start_run_monitor(
        events_df, output, str(tmp_path / "checkpoint")
    ).awaitTermination()
    assert run_monitor.read_attempt_states(spark, output).count() == len(
        {event[:3] for event in TABLES["run_events"]}
    )
    assert snapshot_files(archive) and len(snapshot_files(landing, archive)) == 3


def test_each_arriving_file_is_ingested_exactly_once(spark, lake, tmp_path):
    checkpoint = str(tmp_path / "checkpoint")
    write_file(
        lake.ingress,
        "shop/product_catalog_1 %.csv",
        make_catalog_csv(("1", "a.jpg"), ("2", "")),
    )
    write_file(
        lake.ingress, "shop/product_catalog_other_header.csv", "image,product_id\n"
    )
    write_file(lake.ingress, "shop/stock.csv", make_catalog_csv(("8", "a.jpg")))
    write_file(
        lake.ingress,
        "shop/deeper/product_catalog_9.csv",
        make_catalog_csv(("9", "a.jpg")),
    )
    start_ingest(spark, lake, checkpoint).awaitTermination()
    initial_snapshot = snapshot_files(lake.raw, lake.valid)

    late_file = write_file(
        lake.ingress,
        " 007/product_catalog_2.csv",
        make_catalog_csv((" 3 ", " "), ("4", "")),
    )
    os.utime(late_file, (1e9, 1e9))
    with pytest.raises(StreamingQueryException, match="offline"):
        start_ingest(
            spark, with_unreachable_folder(lake, "invalid"), checkpoint
        ).awaitTermination()
    start_ingest(spark, lake, checkpoint).awaitTermination()

    assert bag(
        read_sides(spark, lake).select("source", "file_name", "product_id", "flag")
    ) == {
        ("shop", "product_catalog_1 %.csv", "1", "valid"): 1,
        ("shop", "product_catalog_1 %.csv", "2", "invalid"): 1,
        (" 007", "product_catalog_2.csv", "3", "valid"): 1,
        (" 007", "product_catalog_2.csv", "4", "invalid"): 1,
    }
    assert initial_snapshot.items() < snapshot_files(lake.raw, lake.valid).items()
    rejected_df = (
        read_audit(spark, lake.audit)
        .filter("stage = 'guard' AND status = 'failed'")
        .select("file_name")
    )
    assert bag(rejected_df) == {("product_catalog_other_header.csv",): 1}

    with pytest.raises(ValueError, match="would be replaced"):
        start_ingest(spark, replace(lake, manifest=f"{lake.manifest}-lost"), checkpoint)


def test_stream_discovers_all_files_drains_ingress_and_removes_temp_files(
    spark, lake, tmp_path, monkeypatch
):
    monkeypatch.setattr(session, "shared_folder", lambda _: str(tmp_path / "shared"))
    checkpoint = str(tmp_path / "checkpoint")
    states_path = str(tmp_path / "states")
    empty_file = write_file(lake.ingress, "shop/product_catalog_0.csv", "")
    write_file(
        lake.ingress, "_b/product_catalog_1.csv", make_catalog_csv(("1", "a.jpg"))
    )
    write_file(
        lake.ingress, "wide/product_catalog_2.csv", f"{HEADER}\n2{',' * 21_000}\n"
    )
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="ZeroDivisionError"
    ):
        patch.setattr(batch, "move_files", lambda *_: 1 / 0)
        start_ingest(spark, lake, checkpoint).awaitTermination()
    start_ingest(spark, lake, checkpoint).awaitTermination()
    audit_snapshot = snapshot_files(lake.audit)
    remove_last_commit(checkpoint)
    start_ingest(spark, lake, checkpoint).awaitTermination()

    assert bag(read_sides(spark, lake).select("source", "product_id")) == {
        ("_b", "1"): 1,
        ("wide", "2"): 1,
    }
    assert (
        set(snapshot_files(lake.ingress)) == {empty_file}
        and len(snapshot_files(lake.archive)) == 2
    )
    assert snapshot_files(lake.audit) == audit_snapshot and not list(
        (tmp_path / "shared").iterdir()
    )
    events_df = read_table_stream(spark, lake.audit, "run_events")
    run_monitor.start_run_monitor(
        events_df, states_path, f"{states_path}-checkpoint"
    ).awaitTermination()
    latest_states_df = (
        run_monitor.read_attempt_states(spark, states_path)
        .groupBy("source")
        .agg(max_by("state", "last_event_at"))
    )
    assert bag(latest_states_df) == {
        ("shop", "failed"): 1,
        ("_b", "completed"): 1,
        ("wide", "completed"): 1,
    }


def test_running_stream_ingests_files_as_they_arrive(spark, lake, tmp_path):
    query = start_ingest(
        spark, lake, str(tmp_path / "checkpoint"), every="100 milliseconds"
    )
    try:
        for file_number in (1, 2):
            staged_file = write_file(
                tmp_path, "upload", make_catalog_csv((str(file_number), "a.jpg"))
            )
            os.renames(
                staged_file, f"{lake.ingress}/shop/product_catalog_{file_number}.csv"
            )
            deadline = time.monotonic() + 120
            while not Path(
                lake.archive, f"shop/product_catalog_{file_number}.csv"
            ).exists():
                assert time.monotonic() < deadline and not query.awaitTermination(0.2)
            assert read_sides(spark, lake).count() == file_number
    finally:
        query.stop()
