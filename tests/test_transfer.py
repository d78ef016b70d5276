"""Tests for archiving to another file system. All failures are simulated."""

import errno
from contextlib import contextmanager
from dataclasses import replace
from pathlib import Path
from types import SimpleNamespace

import pytest

from lakedock import ingest_batch, ingest_file, transfer_archive
from lakedock.sources import file_tasks
from lakedock.sources.clients import FileClient
from tests.support import (
    bag,
    make_catalog_csv,
    snapshot_files,
    listing,
    mounted,
    write_file,
    sides,
    timestamped_file_name,
)


def read_folder_contents(folder):
    return {
        str(path.relative_to(folder)): content
        for path, (_, content) in snapshot_files(folder).items()
    }


def test_transfer_moves_files_with_any_name_and_skips_conflicts(spark, tmp_path):
    src_dir = tmp_path / "old"
    dst_dir = tmp_path / "new"
    movable_files = {
        "shop/_a:1.gz": b"plain",
        "shop/empty": b"",
        "é %/large": bytes(range(256)) * 10_000,
    }
    for name, content in {
        **movable_files,
        "shop/same": b"1",
        "shop/other": b"2",
        "stuck/a": b"3",
    }.items():
        write_file(src_dir, name, content)
    existing_files = {"shop/same": b"1", "shop/other": b"x"}
    # Put a file at the path of one source's destination directory so that its copies fail.
    *_, blocking_file = (
        write_file(dst_dir, name, content)
        for name, content in {**existing_files, "stuck": b""}.items()
    )

    with mounted(spark, dst_dir) as archive:
        with pytest.raises(OSError, match="1 files could not be transferred"):
            transfer_archive(spark, str(src_dir), archive)
        assert listing(src_dir) == {"shop/other", "stuck/a"}
        blocking_file.unlink()
        conflict = {("shop", "other", 1, "conflict"): 1}
        assert bag(transfer_archive(spark, str(src_dir), archive)) == {
            **conflict,
            ("stuck", "a", 1, "moved"): 1,
        }
        snapshot = snapshot_files(tmp_path)
        assert (
            bag(transfer_archive(spark, str(src_dir), archive)) == conflict
            and snapshot_files(tmp_path) == snapshot
        )
    assert read_folder_contents(dst_dir) == {
        **movable_files,
        **existing_files,
        "stuck/a": b"3",
    } and read_folder_contents(src_dir) == {"shop/other": b"2"}
    assert read_folder_contents(f"{src_dir}-originals") == {
        **movable_files,
        "shop/same": b"1",
        "stuck/a": b"3",
    }
    with pytest.raises(ValueError):
        transfer_archive(spark, str(src_dir), str(src_dir / "inner"))


class FaultInjectingFiles(FileClient):
    """File client that simulates two local mounts and routes writes to the destination through ``fault``."""

    def __init__(self, fault):
        super().__init__()
        self._fault = fault

    @contextmanager
    def create(self, path):
        with super().create(path) as stream:
            yield SimpleNamespace(write=lambda data: self._fault(stream, data))

    def rename(self, path, target):
        if ("/new/" in path) != ("/new/" in target):
            raise OSError(errno.EXDEV, "Invalid cross-device link")
        super().rename(path, target)


def break_off(stream, data):
    stream.write(data[:3])
    raise OSError("connection lost")


@pytest.mark.parametrize(
    ("fault", "problem"),
    [
        (break_off, "connection lost"),
        (lambda stream, data: stream.write(data[::-1]), "the copy differs"),
    ],
)
def test_corrupt_copy_is_not_archived_and_is_replaced_on_retry(
    tmp_path, fault, problem
):
    original = write_file(tmp_path, "old/shop/a", "content")
    existing_backup = write_file(tmp_path, "aside/a", "an earlier original")
    paths = {
        "path": "old/shop/a",
        "target": "new/shop/a",
        "partial": "new/partial/a",
        "aside": "aside/a",
    }
    move_request = {
        **{key: f"file:{tmp_path / path}" for key, path in paths.items()},
        "by_copy": False,
        "n_bytes": None,
    }
    (move_request,) = file_tasks.describe(FileClient(), move_request)

    (failed_result,) = file_tasks.move(FaultInjectingFiles(fault), move_request)
    assert (
        problem in failed_result["problem"]
        and original.exists()
        and listing(tmp_path / "new") == {"partial/a"}
    )
    for _ in range(2):
        (retry_result,) = file_tasks.move(
            FaultInjectingFiles(lambda stream, data: stream.write(data)), move_request
        )
        assert retry_result["problem"] is None
    assert read_folder_contents(tmp_path) == {
        "new/shop/a": b"content",
        "aside/a": existing_backup.read_bytes(),
        "aside/a.1": b"content",
    }


def test_batch_ingest_archives_to_another_file_system_and_resumes_interrupted_move(
    spark, lake, tmp_path
):
    content = make_catalog_csv(("1", "a.jpg")).encode()
    names = [f"{source}/{timestamped_file_name(1)}" for source in ("moved", "stuck")]
    for name in names:
        write_file(lake.ingress, name, content)
    blocking_file = write_file(lake.originals, "stuck", "")
    with mounted(spark, tmp_path / "cold") as archive:
        lake = replace(lake, archive=archive)
        with pytest.raises(OSError, match="1 files could not be archived"):
            ingest_batch(spark, lake)
        blocking_file.unlink()
        write_file(lake.ingress, names[0], content + content)
        assert ingest_batch(spark, lake).n_skipped == 2
    assert (
        read_folder_contents(tmp_path / "cold")
        == read_folder_contents(lake.originals)
        == dict.fromkeys(names, content)
    )
    assert listing(lake.ingress) == {names[0]} and sides(spark, lake).total() == 2


def test_single_file_is_archived_to_another_file_system(spark, lake, tmp_path):
    input_file = write_file(
        lake.ingress, "product_catalog.csv", make_catalog_csv(("1", "a.jpg"))
    )
    content = input_file.read_bytes()
    with mounted(spark, tmp_path / "cold") as archive:
        statuses = [
            ingest_file(spark, replace(lake, archive=archive), "shop").status
            for _ in range(2)
        ]
    assert statuses == ["ok", "skipped"] and not Path(input_file).exists()
    assert read_folder_contents(tmp_path / "cold") == {
        "shop/product_catalog.csv": content
    }
