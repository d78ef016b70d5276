"""Tests for listing a file backlog and ingesting it in batches."""

import os
import random
from contextlib import contextmanager

import pyarrow as pa
import pytest
from pyarrow import fs
from pyspark.sql.functions import spark_partition_id

from lakedock import ingest_batch, preview_launch
from lakedock.operators.batches import BatchLimits, iter_batches
from lakedock.plans import batch
from lakedock.plans.manifest import Manifest
from lakedock.sources import file_tasks
from lakedock.sources.clients import FileClient
from lakedock.sources.files import list_files
from tests.support import (
    bag,
    make_catalog_csv,
    snapshot_files,
    create_df,
    listing,
    write_file,
    sides,
    stopping_at,
    timestamped_file_name,
)


@pytest.mark.parametrize(
    "limits", [BatchLimits(1000, 99), BatchLimits(900, 12), BatchLimits()]
)
def test_batches_are_filled_greedily_in_file_order(spark, limits):
    rng = random.Random(1)
    names = [
        f"{prefix}{i}"
        for prefix in ("a", "Z", "é", "😀", "\N{FULLWIDTH TILDE}")
        for i in range(5)
    ]
    files = [
        (name, source, rng.choice([0, 50, 100, 200]))
        for name in names
        for source in "ab"
    ] + [("b", "a", 5000)]
    expected = [[]]
    for file in sorted(files):
        is_full = (
            len(expected[-1]) == limits.n_files
            or sum(row[2] for row in [*expected[-1], file]) > limits.n_bytes
        )
        expected[-1:] = (
            [expected[-1], [file]]
            if expected[-1] and is_full
            else [[*expected[-1], file]]
        )

    files_df = create_df(
        spark,
        rng.sample(files, len(files)),
        "file_name string, source string, n_bytes bigint",
    )
    batches = iter_batches(files_df, len(files), sum(row[2] for row in files), limits)
    assert [sorted(bag(batch_df)) for batch_df in batches] == expected
    assert not list(iter_batches(files_df.limit(0), 0, 0, limits))


def test_retry_reprocesses_only_unfinished_batches(spark, lake):
    content = make_catalog_csv(("1", "a.jpg"), ("2", ""))
    for i in range(5):
        write_file(lake.ingress, f"source {-i}/{timestamped_file_name(i)}", content)

    def run_ingestion():
        return ingest_batch(spark, lake, bytes_per_batch=2 * len(content) + 1)

    with stopping_at(Manifest, "commit", call=2):
        run_ingestion()
    assert len(listing(lake.archive)) == 2 and sides(spark, lake).total() == 4
    with stopping_at(batch, "move_files"):
        run_ingestion()
    assert len(listing(lake.archive)) == 2 and sides(spark, lake).total() == 8

    committed_files = snapshot_files(lake.raw, lake.valid, lake.invalid)
    assert run_ingestion().n_ingested == 3 and not listing(lake.ingress)
    assert (
        committed_files.items()
        < snapshot_files(lake.raw, lake.valid, lake.invalid).items()
    )
    assert list(sides(spark, lake).values()) == [1] * 10
    batches_df = Manifest(spark, lake).deliveries().select("file_name", "batch")
    assert bag(batches_df) == {
        (timestamped_file_name(i), i // 2 + 1): 1 for i in range(5)
    }


def test_preview_does_not_modify_files(spark, lake):
    for tag, content in {"new": "image\n", "done": "", "odd": "photo\n"}.items():
        write_file(lake.ingress, f"shop/{timestamped_file_name(tag)}", content)
    write_file(lake.ingress, "shop/stock.csv", "image\n")
    write_file(lake.archive, f"shop/{timestamped_file_name('done')}", "")
    before = snapshot_files(os.path.dirname(lake.ingress))
    preview_df = preview_launch(spark, lake).select("n_bytes", "status")
    assert bag(preview_df) == {(6, "ok"): 1, (0, "skipped"): 1, (6, "failed"): 1}
    assert snapshot_files(os.path.dirname(lake.ingress)) == before


def test_listing_task_yields_each_page_before_reading_the_next(tmp_path, monkeypatch):
    for i in range(250):
        write_file(tmp_path, str(i), "")
    original_scandir, scanned_names = os.scandir, []

    @contextmanager
    def spy_scandir(folder):
        with original_scandir(folder) as entries:
            yield (scanned_names.append(entry.name) or entry for entry in entries)

    task = file_tasks.for_each_row(
        file_tasks.list_folder, pa.schema({"file_name": pa.string()}), {}, 100
    )
    pages = task([pa.record_batch({"path": [f"file:{tmp_path}"]})])
    with monkeypatch.context() as patch:
        patch.setattr(os, "scandir", spy_scandir)
        assert [(len(page), len(scanned_names)) for page in pages] == [
            (100, 100),
            (100, 200),
            (50, 250),
        ]


def test_size_lookups_for_large_source_are_spread_across_partitions(spark, tmp_path):
    for i in range(400):
        write_file(tmp_path, f"shop/{i}", "x" * i)
    write_file(tmp_path, "shop/deeper/file", "")
    write_file(tmp_path, "of no source", "")
    files = (
        list_files(spark, str(tmp_path))
        .select("file_name", "n_bytes", spark_partition_id())
        .collect()
    )
    assert sorted((int(name), size) for name, size, _ in files) == [
        (i, i) for i in range(400)
    ]
    assert (
        len({partition_id for *_, partition_id in files})
        > spark.sparkContext.defaultParallelism // 2
    )


def test_skips_size_lookup_when_listing_includes_sizes(tmp_path, monkeypatch):
    write_file(tmp_path, "shop/a.csv", "123")
    monkeypatch.setattr(
        FileClient,
        "_connect",
        lambda *_: (fs.SubTreeFileSystem(str(tmp_path), fs.LocalFileSystem()), "."),
    )
    (entry,) = file_tasks.list_folder(FileClient(), {"path": "store://bucket/shop"})
    assert (entry["path"], entry["n_bytes"]) == ("store://bucket/shop/a.csv", 3)
    assert list(file_tasks.describe(None, entry)) == [entry]
