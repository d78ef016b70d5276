"""Tests for corrupt files that fail partway through a read. All corruption is synthetic."""

import gzip
import os
import random
from pathlib import Path

import pytest

from lakedock import Feed, ingest_batch, read_parquet, start_ingest
from lakedock.plans import batch
from lakedock.plans.run import read_audit
from tests.support import (
    bag,
    make_catalog_csv,
    list_data_files,
    snapshot_files,
    listing,
    write_file,
    sides,
    stopping_at,
)

FEED = Feed(pattern="*.csv*", block_bytes=50_000)
N_ROWS = 6000
CONTENT = make_catalog_csv(
    *((str(i), f"{random.Random(i).random()}.jpg") for i in range(N_ROWS))
).encode()


def flipped(data):
    middle = len(data) // 2
    return data[:middle] + bytes([data[middle] ^ 0x01]) + data[middle + 1 :]


def write_with_bad_checksum(spark, folder, name):
    """Write an uncompressed file with a mid-file mismatch against its .crc sidecar, which only Hadoop verifies."""
    staging_dir = f"{folder}-written"
    spark.createDataFrame([(CONTENT.decode()[:-1],)]).coalesce(1).write.mode(
        "overwrite"
    ).text(staging_dir)
    (part_file,) = list_data_files(staging_dir)
    path = write_file(folder, name, flipped(part_file.read_bytes()))
    return write_file(
        path.parent,
        f".{path.name}.crc",
        part_file.with_name(f".{part_file.name}.crc").read_bytes(),
    )


def collect_failures(spark, lake):
    failed_df = read_audit(spark, lake.audit).filter(
        "status = 'failed' AND detail LIKE 'unreadable: %'"
    )
    return failed_df.select("file_name", "stage", "detail").collect()


@pytest.mark.parametrize("streamed", [False, True])
def test_corrupt_files_fail_in_isolation_and_are_ingested_after_repair(
    spark, lake, tmp_path, streamed
):
    def run_ingest():
        if streamed:
            start_ingest(
                spark, lake, str(tmp_path / "checkpoint"), FEED
            ).awaitTermination()
        else:
            ingest_batch(spark, lake, FEED)
        return bag(read_parquet(spark, lake.raw).select("file_name"))

    gzipped = gzip.compress(CONTENT)
    corrupt_files = {
        "cut.csv.gz": gzipped[:-1000],
        "flipped.csv.gz": flipped(gzipped),
        "no trailer.csv.gz": gzipped[:-3],
    }
    for name, data in {**corrupt_files, "packed.csv.gz": gzipped}.items():
        write_file(lake.ingress, f"a shop/{name}", data)
    write_file(lake.ingress, "other/plain.csv", CONTENT)
    crc_path = write_with_bad_checksum(spark, lake.ingress, "a shop/rotten 100%.csv")
    ingress_snapshot = snapshot_files(lake.ingress)

    intact_counts = {("packed.csv.gz",): N_ROWS, ("plain.csv",): N_ROWS}
    assert run_ingest() == intact_counts and sides(spark, lake).total() == 2 * N_ROWS
    assert listing(lake.archive) == {"a shop/packed.csv.gz", "other/plain.csv"}
    assert snapshot_files(lake.ingress).items() < ingress_snapshot.items()
    *gzip_failures, checksum_failure = sorted(collect_failures(spark, lake))
    assert [row[:2] for row in gzip_failures] == [
        (name, "guard") for name in corrupt_files
    ]
    assert (
        checksum_failure[:2] == ("rotten 100%.csv", "raw")
        and "ChecksumException" in checksum_failure.detail
    )

    published_snapshot = snapshot_files(lake.raw, lake.valid)
    crc_path.unlink()
    for name in corrupt_files:
        write_file(lake.ingress, f"a shop/{name}", gzipped)
    assert run_ingest() == {
        **intact_counts,
        **{(name,): N_ROWS for name in [*corrupt_files, "rotten 100%.csv"]},
    }
    assert (
        not listing(lake.ingress)
        and published_snapshot.items() < snapshot_files(lake.raw, lake.valid).items()
    )


def test_files_deleted_after_guard_stage_fail_in_isolation(spark, lake, monkeypatch):
    paths_to_delete = [
        write_file(
            lake.ingress, f"shop/{n}.csv", CONTENT if n else make_catalog_csv(("1", ""))
        )
        for n in range(2)
    ]
    write_file(lake.ingress, "shop/stays.csv", make_catalog_csv(("2", "")))
    original_publish = batch.publish_files

    def delete_then_publish(*args):
        for path in paths_to_delete:
            path.unlink()
        return original_publish(*args)

    monkeypatch.setattr(batch, "publish_files", delete_then_publish)
    result = ingest_batch(spark, lake, FEED)
    assert (result.n_ingested, result.n_refused) == (1, 2)
    assert sides(spark, lake) == {("shop", "stays.csv", "2", "invalid"): 1}


def test_corrupt_resend_preserves_published_rows(spark, lake):
    write_file(lake.ingress, "shop/a.csv", make_catalog_csv(("1", "a.jpg")))
    with stopping_at(batch, "move_files"):
        ingest_batch(spark, lake, FEED)
    write_with_bad_checksum(spark, lake.ingress, "shop/a.csv")
    assert ingest_batch(spark, lake, FEED).n_ingested == 0
    assert sides(spark, lake) == {("shop", "a.csv", "1", "valid"): 1}
    assert Path(lake.ingress, "shop/a.csv").exists() and not os.path.exists(
        lake.archive
    )
