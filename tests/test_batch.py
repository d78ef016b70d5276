import gzip
from collections import Counter
from dataclasses import replace
from pathlib import Path
from unittest import mock

import pytest

from lakedock import (
    SPREADSHEET_FEED,
    Feed,
    ReconciliationError,
    ingest_batch,
    read_parquet,
    read_zone,
)
from lakedock.plans import batch, deliveries
from lakedock.plans.deliveries import publish_rows, read_sides
from lakedock.plans.manifest import Manifest
from lakedock.plans.run import read_audit
from lakedock.sources import feeds
from lakedock.sources.feeds import CATALOG_FEED
from lakedock.sources.files import list_files, move_files
from lakedock.sources.merged_table import MergedTable
from lakedock.sources.zones import Zone
from tests.support import (
    HEADER,
    bag,
    make_catalog_csv,
    list_data_files,
    snapshot_files,
    create_df,
    listing,
    get_executed_plan,
    write_file,
    make_raw_row,
    sides,
    with_unreachable_folder,
)
from tests.support import timestamped_file_name as name


def raw(spark, lake):
    return read_zone(spark, lake, "raw")


def manifest(spark, lake):
    return bag(Manifest(spark, lake).deliveries().select(*batch.MANIFEST_COLUMNS))


def test_ingests_eligible_files_and_leaves_others_in_ingress(spark, lake):
    special_source, special_name = "007 =é%2F[x]", name(" (1)+{a}#'^%")
    eligible_files = {
        ("shop", name(1)): make_catalog_csv(("1", "a.jpg"), ("2", ""), ("2", "")),
        (
            "shop",
            name(2),
        ): "\ufeffIMAGE,grade,product_id,price,price\r\nb.jpg,A,3,1,2,cut\r\n",
        ("shop", name(3)): f"{HEADER}\n\n",
        ("shop", name("one_line")): "image," + "x" * 2**20,
        (special_source, special_name): make_catalog_csv(("4", "")),
        ("shop", name("10:00")): make_catalog_csv(("7", "f.jpg")),
    }
    ineligible_files = {
        ("shop", name("archived")): make_catalog_csv(("5", "c.jpg")),
        ("shop", name("no_image")): "product_id, image\n6,d.jpg\n",
        ("shop", name("twice")): "image,Image\nd.jpg,e.jpg\n",
        ("shop", name("zero_bytes")): "",
        ("shop", "stock.csv"): make_catalog_csv(("8", "g.jpg")),
    }
    for (source, file_name), content in {**eligible_files, **ineligible_files}.items():
        write_file(lake.ingress, f"{source}/{file_name}", content)
    archived_path = write_file(lake.archive, f"shop/{name('archived')}", "earlier")
    write_file(lake.archive, f"other/{name(1)}", "another source's")

    result = ingest_batch(spark, lake, files_per_batch=3)

    assert (result.n_ingested, result.n_skipped, result.n_refused) == (6, 1, 3)
    assert sides(spark, lake) == {
        ("shop", name(1), "1", "valid"): 1,
        ("shop", name(1), "2", "invalid"): 2,
        ("shop", name(2), "3", "valid"): 1,
        (special_source, special_name, "4", "invalid"): 1,
        ("shop", name("10:00"), "7", "valid"): 1,
    }
    assert bag(Manifest(spark, lake).deliveries().select("batch")) == {(1,): 3, (2,): 3}
    for zone in (lake.valid, lake.invalid):
        assert all(
            path.read_text().startswith(f"{HEADER},source,file_name\n")
            for path in list_data_files(zone)
        )
    (wide_row,) = raw(spark, lake).filter("product_id = '3'").collect()
    assert (wide_row.price, wide_row.other_columns) == (
        None,
        [(1, "grade", "A"), (3, "price", "1"), (4, "price", "2")],
    )

    assert listing(lake.ingress) == {"/".join(key) for key in ineligible_files}
    assert all(
        Path(lake.archive, *key).read_bytes() == content.encode()
        for key, content in eligible_files.items()
    )
    assert archived_path.read_text() == "earlier"

    counts = dict(
        zip(
            eligible_files,
            [(3, 1, 2), (1, 1, 0), (0, 0, 0), (0, 0, 0), (1, 0, 1), (1, 1, 0)],
        )
    )
    assert manifest(spark, lake) == Counter(
        (*key, len(eligible_files[key].encode()), *counts[key])
        for key in eligible_files
    )
    expected_events = [
        (file_name, stage, "ok", n_rows, None)
        for (_, file_name), zone_counts in counts.items()
        for stage, n_rows in zip(
            ["guard", "raw", "valid", "invalid", "archive"], [None, *zone_counts, None]
        )
    ] + [
        (name("archived"), "guard", "skipped", None, "name found in the archive"),
        (name("no_image"), "guard", "failed", None, "header: no_image"),
        (name("twice"), "guard", "failed", None, "header: ambiguous_image"),
        (name("zero_bytes"), "guard", "failed", None, "header: empty"),
    ]
    events_df = read_audit(spark, lake.audit).select(
        "file_name", "stage", "status", "n_rows", "detail"
    )
    assert bag(events_df) == Counter(expected_events)


def test_retry_overwrites_only_failed_run_output(spark, lake, monkeypatch):
    write_file(
        lake.ingress,
        f"shop/{name('done')}",
        make_catalog_csv(("1", "a.jpg"), ("2", "")),
    )
    first_run = ingest_batch(spark, lake)
    committed_snapshot = snapshot_files(lake.raw, lake.valid, lake.invalid)

    for tag in ("fixed", "emptied", "withdrawn"):
        write_file(
            lake.ingress,
            f"shop/{name(tag)}",
            make_catalog_csv(("3", "b.jpg"), ("4", "")),
        )
    with monkeypatch.context() as patch, pytest.raises(ZeroDivisionError):
        patch.setattr(MergedTable, "merge", lambda *_: 1 / 0)
        ingest_batch(spark, lake)
    assert listing(lake.archive) == {f"shop/{name('done')}"}
    assert (
        sides(spark, lake).total() == 2 and read_parquet(spark, lake.raw).count() == 8
    )

    write_file(
        lake.ingress,
        f"shop/{name('fixed')}",
        make_catalog_csv(("3", "b.jpg"), ("4", "c.jpg")),
    )
    write_file(lake.ingress, f"shop/{name('emptied')}", make_catalog_csv())
    Path(lake.ingress, "shop", name("withdrawn")).unlink()
    ingest_batch(spark, lake)
    assert sides(spark, lake) == {
        ("shop", name("done"), "1", "valid"): 1,
        ("shop", name("done"), "2", "invalid"): 1,
        ("shop", name("fixed"), "3", "valid"): 1,
        ("shop", name("fixed"), "4", "valid"): 1,
    }
    assert bag(read_parquet(spark, lake.raw).select("file_name")) == {
        (name("done"),): 2,
        (name("fixed"),): 2,
    }
    assert (
        committed_snapshot.items()
        <= snapshot_files(lake.raw, lake.valid, lake.invalid).items()
    )
    audit_df = read_audit(spark, lake.audit)
    assert audit_df.filter(audit_df.run_id == first_run.run_id).count() == 5
    assert bag(audit_df.filter("status = 'failed'").select("stage")) == {
        ("archive",): 3
    }

    before = snapshot_files(lake.raw, lake.valid, lake.invalid, lake.manifest)
    assert ingest_batch(spark, lake).n_ingested == 0
    assert snapshot_files(lake.raw, lake.valid, lake.invalid, lake.manifest) == before


def test_uncommitted_rows_stay_hidden_after_input_files_are_deleted(spark, lake):
    pending_path = write_file(
        lake.ingress, f"shop/{name(1)}", make_catalog_csv(("1", "a.jpg"))
    )
    with pytest.raises(Exception, match="offline"):
        ingest_batch(spark, with_unreachable_folder(lake, "invalid"))
    assert (
        list_data_files(lake.valid)
        and not sides(spark, lake)
        and not listing(lake.archive)
    )
    pending_path.unlink()
    ingest_batch(spark, lake)
    assert not sides(spark, lake) and raw(spark, lake).isEmpty()


def test_retry_completes_archiving_without_rewriting_data(spark, lake):
    content = make_catalog_csv(("1", "a.jpg"))
    for path in (f"moved/{name(1)}", f"stuck/{name(1)}", f"stuck/{name('resent')}"):
        write_file(lake.ingress, path, content)
    # Create a file at the source's archive directory path so that its moves fail.
    blocking_path = write_file(lake.archive, "stuck", "")
    with pytest.raises(OSError, match="2 files could not be archived"):
        ingest_batch(spark, lake)
    blocking_path.unlink()
    before = snapshot_files(lake.raw, lake.valid, lake.invalid, lake.manifest)

    resent_path = Path(lake.ingress, "stuck", name("resent"))
    resent_path.unlink()
    assert ingest_batch(spark, lake).n_ingested == 1
    assert listing(lake.archive) == {f"moved/{name(1)}", f"stuck/{name(1)}"}
    assert snapshot_files(lake.raw, lake.valid, lake.invalid, lake.manifest) == before
    assert sides(spark, lake).total() == manifest(spark, lake).total() == 3

    # Until a file is archived, resending it under the same name overwrites its published rows.
    resent_path.write_text(make_catalog_csv(("2", "")))
    assert ingest_batch(spark, lake).n_ingested == 1 and not listing(lake.ingress)
    assert sides(spark, lake)["stuck", name("resent"), "2", "invalid"] == 1
    assert (
        sides(spark, lake).total()
        == raw(spark, lake).count()
        == manifest(spark, lake).total()
        == 3
    )

    with pytest.raises(ValueError, match="would be replaced"):
        ingest_batch(spark, replace(lake, manifest=f"{lake.manifest}-lost"))


def test_manifest_lookup_filters_out_earlier_file_names(spark, lake, monkeypatch):
    original_deliveries = Manifest.deliveries
    lookup_dfs = []

    def spy_deliveries(*args):
        lookup_dfs.append(original_deliveries(*args))
        return lookup_dfs[-1]

    with monkeypatch.context() as patch:
        patch.setattr(Manifest, "deliveries", spy_deliveries)
        for tag in (1, 2, 3):
            write_file(
                lake.ingress, f"shop/{name(tag)}", make_catalog_csv((str(tag), "a.jpg"))
            )
            ingest_batch(spark, lake)
    assert [df.count() for df in lookup_dfs] == [0, 0]
    assert "GreaterThanOrEqual(file_name" in get_executed_plan(lookup_dfs[-1])
    assert sides(spark, lake).total() == manifest(spark, lake).total() == 3


def test_file_replaced_mid_run_stays_in_ingress_and_is_recorded_once(
    spark, lake, monkeypatch
):
    corrected = make_catalog_csv(("1", "a.jpg"), ("2", "b.jpg"))
    write_file(lake.ingress, f"shop/{name(1)}", make_catalog_csv(("1", "")))

    def publish_then_resend(*args):
        published = deliveries.publish_files(*args)
        write_file(lake.ingress, f"shop/{name(1)}", corrected)
        return published

    write_file(lake.ingress, f"other/{name(1)}", "image\nc.jpg\n")
    with monkeypatch.context() as patch:
        patch.setattr(batch, "publish_files", publish_then_resend)
        assert ingest_batch(spark, lake).n_refused == 1
    assert (
        listing(lake.archive) == {f"other/{name(1)}"}
        and read_parquet(spark, lake.raw).count() == 1
    )
    failed_df = (
        read_audit(spark, lake.audit)
        .filter("status = 'failed'")
        .select("source", "detail")
    )
    assert bag(failed_df) == {("shop", "the file changed during the run"): 1}

    ingest_batch(spark, lake)
    assert manifest(spark, lake) == {
        ("shop", name(1), len(corrected), 2, 2, 0): 1,
        ("other", name(1), 12, 1, 1, 0): 1,
    }
    assert bag(read_sides(spark, lake).select("flag")) == {("valid",): 3}


def test_rows_written_to_wrong_delivery_fail_reconciliation(spark, lake, monkeypatch):
    for tag in (1, 2):
        write_file(lake.ingress, f"shop/{name(tag)}", make_catalog_csv(("1", "a.jpg")))
    original_split = deliveries.split
    monkeypatch.setattr(
        deliveries,
        "split",
        lambda df, rule: original_split(df.replace(name(1), name(2)), rule),
    )
    with pytest.raises(ReconciliationError, match="valid"):
        ingest_batch(spark, lake)
    assert not listing(lake.archive)


def test_move_files_is_idempotent_and_never_overwrites(spark, lake):
    for file_name in ("free", "taken"):
        write_file(lake.ingress, f"shop/{file_name}", "new")
    write_file(lake.archive, "shop/taken", "old")
    files_df = spark.createDataFrame(
        list_files(spark, lake.ingress).toArrow(),
        list_files(spark, lake.ingress).schema,
    )
    moves_df = move_files(files_df, lake.archive, lake.originals).select(
        "file_name", "problem"
    )
    for _ in range(2):
        assert set(bag(moves_df.limit(9))) == {
            ("free", None),
            ("taken", "the archive already holds a file of this name"),
        }
    assert {
        path.name: content
        for path, (_, content) in snapshot_files(lake.archive).items()
    } == {
        "free": b"new",
        "taken": b"old",
    }


def test_ingests_custom_feed_with_compressed_files(spark, lake):
    feed = Feed(
        columns=("SKU", "unit.price", "photo"),
        required=("sku", "unit.price"),
        pattern="stock_?.csv.gz",
    )
    write_file(
        lake.ingress, "shop/stock_1.csv.gz", gzip.compress(b"unit.price,sku\n5,a\n,b\n")
    )
    # Synthetic file that starts with the gzip magic bytes but is not valid gzip.
    write_file(lake.ingress, "shop/stock_2.csv.gz", b"\x1f\x8bunit.price,sku\n5,a\n")
    result = ingest_batch(spark, lake, feed)
    assert (result.n_ingested, result.n_refused) == (1, 1)
    assert set(bag(read_sides(spark, lake, feed).drop("source", "file_name"))) == {
        ("a", "5", None, "valid"),
        ("b", None, None, "invalid"),
    }


@pytest.mark.parametrize(
    "options",
    [
        {"columns": ("a", "A"), "required": ()},
        {"columns": ("image", "Source")},
        {"required": ("grade",)},
    ],
)
def test_rejects_invalid_feed_config(options):
    with pytest.raises(ValueError):
        Feed(**options)


def test_ingest_is_noop_without_ingress_directory(spark, lake):
    assert ingest_batch(spark, lake).n_ingested == 0
    assert not sides(spark, lake)


def test_republishing_clears_stale_rows_from_zone_with_no_new_rows(spark, lake):
    def make_catalog_df(*records):
        return create_df(
            spark,
            [make_raw_row(file_name=f, product_id=p, image=i) for f, p, i in records],
            "catalog_rows",
        )

    publish_rows(
        make_catalog_df(
            ("a", "1", "x"), ("a", "2", None), ("b", "3", None), ("c", "4", None)
        ),
        lake,
    )
    corrected_files_df = create_df(
        spark, [("shop", "a"), ("shop", "b")], "source string, file_name string"
    )
    publish_rows(
        make_catalog_df(("a", "1", "x"), ("c", "5", "ignored")),
        lake,
        corrected_files_df,
    )
    assert sides(spark, lake) == {
        ("shop", "a", "1", "valid"): 1,
        ("shop", "c", "4", "invalid"): 1,
    }


@pytest.mark.parametrize(
    "feed",
    [CATALOG_FEED, replace(CATALOG_FEED, block_bytes=4000), SPREADSHEET_FEED],
    ids=["lines", "lines in blocks", "spreadsheet"],
)
def test_truncates_very_wide_rows_without_repeating_writes(spark, lake, feed):
    for tag in (1, "10:00"):
        write_file(
            lake.ingress, f"wide/{name(tag)}", f"{HEADER}\n1,,,,,,a.jpg{',' * 90_000}\n"
        )
    write_file(lake.ingress, f"shop/{name(1)}", make_catalog_csv(("2", "")))
    with mock.patch.object(
        Zone, "write", autospec=True, side_effect=Zone.write
    ) as mock_write:
        assert ingest_batch(spark, lake, feed).n_ingested == 3
    wide_rows = {("wide", name(tag), "1", "valid"): 1 for tag in (1, "10:00")}
    assert (
        sides(spark, lake) == {**wide_rows, ("shop", name(1), "2", "invalid"): 1}
        and mock_write.call_count == 3
    )


def test_ingests_oversized_header_without_broadcast(spark, lake, monkeypatch):
    monkeypatch.setattr(feeds, "_MAX_BROADCAST_BYTES", 2**20)
    monkeypatch.setattr(feeds.F, "broadcast", None)
    write_file(lake.ingress, f"shop/{name(1)}", f"{'x' * 2**20},image\nextra,a.jpg\n")
    assert ingest_batch(spark, lake).n_ingested == 1
    (row,) = raw(spark, lake).collect()
    assert (row.image, row.other_columns) == ("a.jpg", [(0, "x" * 2**20, "extra")])


def test_reports_all_rejected_files_without_audit_table(spark, lake, caplog):
    for i in range(25):
        write_file(lake.ingress, f"shop/{name(i)}", "id,photo\n")
    assert ingest_batch(spark, replace(lake, audit=None)).n_refused == 25
    rejected_df = read_parquet(
        spark, caplog.messages[-1].removeprefix("all refused files are listed in ")
    )
    assert bag(rejected_df) == {
        ("shop", name(i), "header: no_image"): 1 for i in range(25)
    }
