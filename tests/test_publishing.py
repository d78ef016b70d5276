"""Tests for the files that publishing jobs write, in addition to the rows they return."""

from collections import Counter
from datetime import datetime

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit, nullif

from lakedock import Layout, ReconciliationError, has_image, read_parquet, split
from lakedock.catalog import CATALOG_COLUMNS
from lakedock.plans import compaction, exports, sides, validation
from lakedock.sources.tables import read_table
from tests.support import (
    HEADER,
    bag,
    list_data_files,
    create_df,
    make_raw_row,
    run_duckdb_query,
    write_tables,
)


def count_valid_and_invalid(tables):
    return tuple(
        run_duckdb_query(
            "SELECT count(image), count(*) - count(image) FROM catalog_rows", tables
        )
        .to_pylist()[0]
        .values()
    )


def test_each_source_gets_one_file_with_one_header(
    spark, sample_tables, awkward, tmp_path
):
    exports.single_file_export(spark, sample_tables, str(tmp_path))
    sources = {
        row.source
        for row in exports.single_file_export(spark, awkward, str(tmp_path)).collect()
    }
    files = list_data_files(tmp_path)
    assert len(files) == len({path.parent for path in files}) == len(sources)
    assert all(path.read_text().startswith(f"{HEADER}\n") for path in files)


def test_parallel_sink_respects_max_rows_per_file(spark, awkward, tmp_path):
    written_df = exports.parallel_sink(
        spark, awkward, str(tmp_path), max_rows_per_file=100
    )
    rows_per_file = bag(written_df.select("_metadata.file_path"))
    assert (
        max(rows_per_file.values()) == 100
        and rows_per_file.total() == count_valid_and_invalid(awkward)[0]
    )


def test_partitioned_sink_writes_balanced_files(spark, sample_tables):
    stats_by_flag = {
        row.flag: row
        for row in exports.balanced_partitioned_sink(spark, sample_tables).collect()
    }
    assert (
        stats_by_flag["valid"].n_rows,
        stats_by_flag["invalid"].n_rows,
    ) == count_valid_and_invalid(sample_tables)
    assert all(
        row.n_files == 8 and row.max_file_rows <= row.n_rows / 6
        for row in stats_by_flag.values()
    )


@pytest.mark.parametrize("tables", ["awkward", "empty_tables"])
def test_split_strategies_produce_same_valid_and_invalid_counts(spark, request, tables):
    tables = request.getfixturevalue(tables)
    results = sides.split_strategy_comparison(spark, tables).collect()
    assert sorted(row.strategy for row in results) == [
        "one_flagged_output",
        "two_outputs",
    ]
    assert all(
        (row.n_valid, row.n_invalid) == count_valid_and_invalid(tables)
        and row.seconds > 0
        for row in results
    )


@pytest.mark.parametrize(
    "damage",
    [
        lambda df: df.distinct(),
        lambda df: df.replace("a", "A"),
        lambda df: df.replace("other", "shop"),
        lambda df: df.withColumn("image", nullif("image", lit(" "))),
    ],
)
def test_reconciliation_detects_missing_changed_and_misrouted_rows(
    spark, tmp_path, damage
):
    rows = [
        make_raw_row(name="a", image="x"),
        make_raw_row(name="a", image="x"),
        make_raw_row(source="other", image=" "),
    ]
    raw_df = create_df(spark, rows, "catalog_rows").select(*CATALOG_COLUMNS, "source")
    sides.write_split(
        split(damage(raw_df), has_image()), str(tmp_path), Layout(folders=["source"])
    )
    with pytest.raises(ReconciliationError):
        sides.reconcile_split(raw_df, str(tmp_path))


def test_invalid_rules_are_reported_and_their_sources_skipped(spark, tmp_path, caplog):
    rows = [
        make_raw_row(source="broken", image="x"),
        make_raw_row(source="strict", image="x"),
        make_raw_row(source="", image="x"),
    ]
    rules = [("broken", None, ["image", "Grade"]), ("strict", None, ["PRICE", "name"])]
    tables = write_tables(tmp_path / "tables", catalog_rows=rows, feed_rules=rules)
    validated_df = validation.rule_driven_split(spark, tables, str(tmp_path / "out"))
    assert set(bag(validated_df.select("source", "flag", "missing"))) == {
        ("strict", "invalid", "name,price"),
        ("", "valid", None),
    }
    assert (tmp_path / "out/rows/flag=invalid/source=strict").is_dir()
    (invalid_rule,) = read_parquet(spark, str(tmp_path / "out/broken_rules")).collect()
    assert (invalid_rule.source, invalid_rule.unknown) == ("broken", ["grade"])
    assert "1 sources require unknown columns" in caplog.text


def test_quality_gate_quarantines_all_rows_of_held_deliveries(
    spark, awkward, sample_tables, tmp_path
):
    validation.delivery_quality_gate(spark, sample_tables, str(tmp_path))
    results = validation.delivery_quality_gate(spark, awkward, str(tmp_path)).collect()
    held_keys = {
        (row.source, row.file_name) for row in results if row.verdict == "held"
    }
    assert 0 < len(held_keys) < len(results)
    expected = Counter(
        (
            *row,
            (
                "quarantine"
                if row[:2] in held_keys
                else "invalid" if row[-1] is None else "valid"
            ),
        )
        for row in bag(read_table(spark, awkward, "catalog_rows")).elements()
    )
    assert bag(read_parquet(spark, str(tmp_path / "rows"))) == expected


def test_typed_catalog_casts_rows_and_quarantines_failures_unchanged(spark, tmp_path):
    rows = [
        make_raw_row(name="a", size=" 07", price="1.5", image="x"),
        make_raw_row(size="XL", price=" 2 ", image="x"),
    ]
    validation.typed_catalog(
        spark,
        write_tables(tmp_path / "tables", catalog_rows=rows),
        str(tmp_path / "out"),
    )
    typed_df, quarantine_df = (
        read_parquet(spark, str(tmp_path / "out" / name))
        for name in ("typed", "quarantine")
    )
    assert typed_df.select("size", "price").dtypes == [
        ("size", "int"),
        ("price", "decimal(12,2)"),
    ]
    assert set(bag(typed_df.select("name", "size", "price"))) == {("a", 7, 1.5)}
    assert set(bag(quarantine_df)) == {(*rows[1], "size")}


def test_well_formed_lines_are_parsed_and_malformed_lines_quarantined(spark, tmp_path):
    # Synthetic input: a well-formed line, a blank line and a line with too few fields.
    lines_df = create_df(
        spark,
        [(1, '010,"a,\\"b", c ,,"",5"x,\r'), (2, " \r"), (3, "1,2\r")],
        "catalog_lines",
    )
    assert set(bag(validation.quarantine_malformed_lines(lines_df, str(tmp_path)))) == {
        (3, "1,2\r", "too_few_fields")
    }
    assert set(bag(read_parquet(spark, str(tmp_path / "rows")))) == {
        (1, "010", 'a,"b', " c ", None, None, '5"x', None)
    }


def test_compaction_fills_files_to_row_limit_even_with_identical_rows(spark, tmp_path):
    row_counts = {("hot", 1): 1001, ("hot", 2): 300, ("007", 1): 100, ("", 1): 1}
    rows = [
        make_raw_row(source=s, delivered_at=datetime(2024, month, 9))
        for (s, month), n in row_counts.items()
        for _ in range(n)
    ]
    raw_df = read_table(
        spark, write_tables(tmp_path / "tables", catalog_rows=rows), "catalog_rows"
    )
    output = tmp_path / "out"
    compaction.compact(raw_df, str(output), rows_per_file=7000)
    partition_stats_df = compaction.compact(raw_df, str(output), rows_per_file=100)
    assert set(
        bag(partition_stats_df.select("source", "month", "n_rows", "n_files"))
    ) == {
        ("hot", "2024-01", 1001, 11),
        ("hot", "2024-02", 300, 3),
        ("007", "2024-01", 100, 1),
        ("", "2024-01", 1, 1),
    }
    assert Counter(
        pq.read_metadata(path).num_rows for path in list_data_files(output)
    ) == {100: 14, 1: 2}
