"""Tests for ingesting spreadsheet CSV exports. The malformed bytes are synthetic test data."""

import csv
import io
import random
from collections import Counter
from dataclasses import replace

import pytest
from pyspark.sql.functions import spark_partition_id

from lakedock import SPREADSHEET_FEED, ingest_batch, read_parquet, start_ingest
from lakedock.catalog import CATALOG_COLUMNS
from lakedock.plans.deliveries import read_sides
from lakedock.plans.run import read_audit
from lakedock.sources import record_tasks
from lakedock.sources.feeds import scan_feed_rows
from lakedock.sources.files import inspect_files, list_files
from tests.support import HEADER, bag, write_file


def expected_row(file_name, *values):
    values = [value or None for value in [*values, *[None] * 7][:7]]
    return ("shop", file_name, *values, "invalid" if values[-1] is None else "valid")


def random_export(rng, large):
    """Generate a random export with ``csv.writer`` and mixed line endings, and return its text and records."""
    alphabet = ["a", "é", ",", '"', "\\", " ", "\n", "\r\n", "x\r", "\x00", "#"]
    records = [
        [
            "id",
            *(
                "".join(rng.choices(alphabet, k=rng.randrange(5)))
                for _ in range(rng.randrange(10))
            ),
        ]
        for _ in range(60_000 if large else 300)
    ]
    buffer = io.StringIO(newline="")
    for record in [CATALOG_COLUMNS, *records]:
        quoting = rng.choice([csv.QUOTE_MINIMAL, csv.QUOTE_ALL])
        csv.writer(
            buffer, lineterminator=rng.choice(["\n", "\r\n"]), quoting=quoting
        ).writerow(record)
    return buffer.getvalue(), records


@pytest.mark.parametrize("streamed", [False, True])
def test_ingest_preserves_exported_values(spark, lake, tmp_path, streamed):
    rng = random.Random(5)
    expected = Counter()
    for index in range(4):
        content, records = random_export(rng, large=index == 0)
        write_file(lake.ingress, f"shop/{index}.csv", content)
        expected.update(expected_row(f"{index}.csv", *record) for record in records)

    body = b'\r\n1,caf\xe9 \xf0\x9f\x98,,,,, \r\n\r\n \t\r\n\n" "\r\n""\r\n,,,,,,\r\n'
    body += HEADER.encode() + b'\r\n2,"a""\\"'
    write_file(
        lake.ingress, "shop/odd.csv", b"\xef\xbb\xbf" + HEADER.upper().encode() + body
    )
    edge_cases = [
        ["1", "caf\ufffd \ufffd", "", "", "", "", " "],
        [" "],
        [],
        [],
        CATALOG_COLUMNS,
        ["2", 'a"\\'],
    ]
    expected.update(expected_row("odd.csv", *record) for record in edge_cases)
    write_file(lake.ingress, "shop/header_only.csv", HEADER)
    write_file(lake.ingress, "shop/other_header.csv", "image,product_id\nx.jpg,1\n")

    if streamed:
        query = start_ingest(
            spark,
            lake,
            str(tmp_path / "checkpoint"),
            SPREADSHEET_FEED,
            max_files_per_batch=4,
        )
        query.awaitTermination()
    else:
        ingest_batch(spark, lake, SPREADSHEET_FEED)

    assert bag(read_sides(spark, lake, SPREADSHEET_FEED)) == expected
    assert read_parquet(spark, lake.raw).count() == expected.total()
    rejected_df = (
        read_audit(spark, lake.audit)
        .filter("status = 'failed'")
        .select("file_name", "detail")
    )
    assert bag(rejected_df) == {("other_header.csv", "header: nonstandard"): 1}


@pytest.mark.parametrize(("block_bytes", "chunk_bytes"), [(1, 9), (7, 3), (500, 64)])
def test_parallel_read_handles_arbitrary_block_boundaries(
    spark, tmp_path, monkeypatch, block_bytes, chunk_bytes
):
    monkeypatch.setattr(record_tasks, "_CHUNK_BYTES", chunk_bytes)
    content, _ = random_export(random.Random(block_bytes), large=False)
    # Add values longer than a block that resemble records or consist of quotes, plus literal quotes in unquoted fields.
    content += (
        'id,"'
        + "inner,row\n" * 150
        + '"\nid,"'
        + '""' * 600
        + '\n"\nid,5" disk\nid,"next\n",a""b"\nid,last'
    )
    records = list(csv.reader(io.StringIO(content, newline="")))[1:]
    write_file(tmp_path, "shop/a.csv", content)

    files = inspect_files(list_files(spark, str(tmp_path)), block_bytes=block_bytes)
    feed = replace(SPREADSHEET_FEED, block_bytes=block_bytes)
    rows = scan_feed_rows(
        files, feed, lambda df: df.select(spark_partition_id(), *feed.columns).collect()
    ).result
    assert Counter(row[1:] for row in rows) == Counter(
        expected_row("a.csv", *record)[2:-1] for record in records
    )
    assert len({row[0] for row in rows}) > spark.sparkContext.defaultParallelism // 2


def test_unterminated_record_fails_only_its_own_file(spark, lake, monkeypatch):
    monkeypatch.setattr(record_tasks, "MAX_RECORD_BYTES", 5000)
    write_file(
        lake.ingress,
        "a shop/open quote.csv",
        f'{HEADER}\n1\n2,"unclosed' + "\n3,row" * 9000,
    )
    write_file(lake.ingress, "a shop/sound.csv", f"{HEADER}\n4\n")
    result = ingest_batch(spark, lake, replace(SPREADSHEET_FEED, block_bytes=2000))
    assert (result.n_ingested, result.n_refused) == (1, 1)
    assert bag(read_parquet(spark, lake.raw).select("product_id")) == {("4",): 1}
    failed_df = (
        read_audit(spark, lake.audit)
        .filter("status = 'failed'")
        .select("file_name", "detail")
    )
    assert bag(failed_df) == {
        ("open quote.csv", "unreadable: a record has more than 5000 bytes"): 1
    }
