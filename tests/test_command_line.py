"""End-to-end tests for the CLI commands and for reports built on data recorded by real job runs."""

from pathlib import Path
from urllib.parse import urlsplit
from urllib.request import url2pathname

import pytest

from lakedock import EvolvingTable, read_parquet, write_parquet
from lakedock.cli import main
from lakedock.queries import get_table_queries
from lakedock.streaming.counts import rule_violations_table
from lakedock.streaming.run_monitor import read_attempt_states
from tests.support import (
    HEADER,
    bag,
    make_catalog_csv,
    list_data_files,
    snapshot_files,
    create_df,
    write_file,
    make_raw_row,
    write_tables,
)

pytestmark = pytest.mark.usefixtures("spark")


def test_exit_code_and_log_report_run_outcome(spark, lake, tmp_path):
    log_file = str(tmp_path / "ingest.log")
    tables_dir = str(tmp_path / "tables")
    folders = [lake.ingress, lake.raw, lake.valid, lake.invalid, lake.archive]

    def ingest(*options):
        return main(
            [
                "--log-file",
                log_file,
                "ingest",
                "shop",
                *folders,
                "--single-file",
                *options,
            ]
        )

    write_file(
        lake.ingress, "product_catalog.csv", make_catalog_csv(("1", "a.jpg"), ("2", ""))
    )
    assert [ingest("--required", "grade"), ingest(), ingest()] == [1, 0, 0]
    assert [path.read_text() for path in list_data_files(lake.invalid)] == [
        f"{HEADER}\n2,,,,,,\n"
    ]

    assert (
        main(["snapshot", str(tmp_path / "no lake"), tables_dir, "--logs", log_file])
        == 0
    )
    runs = (
        get_table_queries()["log_run_outcomes"](spark, tables_dir)
        .orderBy("line_no")
        .collect()
    )
    assert [(run.outcome, run.failed_step) for run in runs] == [
        ("failed", "guard"),
        ("completed", None),
        ("skipped", None),
    ]


def test_reports_run_on_live_lake_snapshot(spark, lake, tmp_path):
    root = str(Path(lake.ingress).parent)
    tables_dir = str(tmp_path / "tables")
    content = make_catalog_csv(("1", "a.jpg"), ("2", ""))
    write_file(lake.ingress, "shop/product_catalog_1.csv", content)
    write_file(lake.ingress, "shop/product_catalog_2.csv", "id,photo\r\n1,a.jpg\r\n")
    assert main(["batch", root]) == 0
    write_file(lake.ingress, "shop/product_catalog_1.csv", content + "3,,,,,,\n")
    assert main(["snapshot", root, tables_dir]) == 0

    def run_report(name, *columns):
        result_dir = str(tmp_path / name)
        assert main(["query", name, tables_dir, "--result", result_dir]) == 0
        return set(bag(read_parquet(spark, result_dir).select(*columns)).elements())

    assert run_report("row_counts", "*") == {(2, 1, 1)}
    assert run_report("header_check", "verdict") == {("standard",), ("no_image",)}
    assert run_report("blocked_resends", "n_bytes", "archived_bytes") == {
        (len(content) + 8, len(content))
    }
    assert run_report("ingress_backlog", "n_blocked", "n_pending", "pending_bytes") == {
        (1, 1, 19)
    }
    assert run_report("stage_durations", "stage") == {
        ("raw",),
        ("valid",),
        ("invalid",),
        ("archive",),
    }
    assert (
        run_report("audit_count_check", "*")
        == run_report("archive_audit_check", "*")
        == set()
    )

    states_dir = str(tmp_path / "states")
    assert (
        main(
            [
                "follow",
                "run-monitor",
                lake.audit,
                states_dir,
                str(tmp_path / "checkpoint"),
            ]
        )
        == 0
    )
    assert set(
        bag(read_attempt_states(spark, states_dir).select("state", "n_stages_ok"))
    ) == {("completed", 5), ("failed", 0)}


@pytest.mark.parametrize("command", ["batch", "stream"])
def test_custom_feed_and_directory_options(lake, tmp_path, command):
    write_file(lake.ingress, "shop/stock.txt", 'sku,price\na,1\n" b""\n",\n')
    folders = [
        str(Path(lake.ingress).parent),
        *[str(tmp_path / "checkpoint")] * (command == "stream"),
    ]
    feed_args = [
        "--spreadsheet",
        "--pattern",
        "*.txt",
        "--columns",
        "sku",
        "price",
        "--required",
        "price",
    ]
    assert (
        main([command, *folders, *feed_args, "--invalid", str(tmp_path / "rejects")])
        == 0
    )
    assert any(
        '\n" b""\n",' in path.read_text()
        for path in list_data_files(tmp_path / "rejects")
    )


def test_convert(spark, tmp_path):
    assert (
        main(
            [
                "convert",
                str(write_file(tmp_path, "a.csv", "id\n007\n")),
                str(tmp_path / "copy"),
            ]
        )
        == 0
    )
    assert set(bag(read_parquet(spark, str(tmp_path / "copy")))) == {("007",)}


def test_read_only_query_rejects_output_option(awkward, tmp_path):
    assert main(["query", "row_counts", awkward, "--output", str(tmp_path)]) == 1
    assert main(["query", "parquet_sink", awkward, "--output", str(tmp_path)]) == 0
    assert list_data_files(tmp_path)


@pytest.mark.parametrize("option", ["--output", "--result"])
def test_query_never_overwrites_input_tables(tmp_path, option):
    tables_dir = write_tables(tmp_path / "tables")
    before = snapshot_files(tmp_path)
    assert main(["query", "parquet_sink", tables_dir, option, str(tmp_path)]) == 1
    assert snapshot_files(tmp_path) == before


def test_follow_rule_violations_requires_rules_table(spark, tmp_path):
    tables_dir = write_tables(
        tmp_path / "tables", feed_rules=[("shop", None, ["price"])]
    )
    write_parquet(
        create_df(spark, [make_raw_row(price="1"), make_raw_row()], "catalog_rows"),
        str(tmp_path / "landing"),
    )
    command = [
        "follow",
        "rule-violations",
        *(str(tmp_path / name) for name in ("landing", "counts", "checkpoint")),
    ]
    assert [main(command), main([*command, "--tables", tables_dir])] == [1, 0]
    assert bag(rule_violations_table(str(tmp_path / "counts")).read(spark)) == {
        ("shop", "price", 2, 1): 1
    }


def test_ingest_rule_change_rollback_and_transfer_workflow(
    spark, lake, tmp_path, capsys
):
    root = str(Path(lake.ingress).parent)
    table_path = str(tmp_path / "table")
    write_file(
        lake.ingress, "shop/product_catalog_1.csv", make_catalog_csv(("1", "a.jpg"))
    )

    def run_cli(*command):
        assert main(command) == 0
        return capsys.readouterr().out

    def read_published_files(zone):
        return [
            Path(url2pathname(urlsplit(url).path)).read_text()
            for url in run_cli("files", root, zone).split()
        ]

    assert "ok|1|61" in run_cli("pending", root).replace(" ", "")
    run_cli("batch", root, "--batch-bytes", "100")
    expected_contents = [
        f"{HEADER},source,file_name\n1,,,,,,a.jpg,shop,product_catalog_1.csv\n"
    ]
    run_cli(
        "change-rule",
        root,
        "priced",
        "--required",
        "image",
        "price",
        "--since",
        "2001-01-01",
    )
    assert (read_published_files("valid"), read_published_files("invalid")) == (
        [],
        expected_contents,
    )
    run_cli("roll-back", root, "priced")
    assert (read_published_files("valid"), read_published_files("invalid")) == (
        expected_contents,
        [],
    )

    assert "moved" in run_cli("transfer", lake.archive, str(tmp_path / "cold"))
    run_cli("load", str(tmp_path / "cold"), table_path)
    assert bag(EvolvingTable(table_path).read(spark).select("_source", "image")) == {
        ("shop", "a.jpg"): 1
    }
