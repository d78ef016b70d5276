import logging
from collections import Counter
from dataclasses import replace
from pathlib import Path

import pytest
from pyspark.errors import AnalysisException
from pyspark.sql.functions import col

from lakedock import convert, ingest_file, ingest_file_flagged, read_parquet, write_csv
from lakedock.plans import single_file
from lakedock.plans.run import read_audit
from tests.support import (
    bag,
    list_data_files,
    snapshot_files,
    write_file,
    with_unreachable_folder,
)

FILE_NAME = "product_catalog.csv"
CONTENT = b"id,Extra field,IMAGE\r\n010, a ,x.jpg\r\n2,b,\r\n2,b,\r\n\r\n3,c, \r\n"
VALID_LINES = ["010,a,x.jpg", '3,c,""']
INVALID_LINES = ["2,b,", "2,b,"]


def records(*path_parts, header="id,Extra field,IMAGE"):
    files = [
        path.read_text().splitlines() for path in list_data_files(Path(*path_parts))
    ]
    assert files and all(lines[0] == header for lines in files)
    return sorted(line for lines in files for line in lines[1:])


def assert_ingested(spark, lake, source="shop"):
    assert records(lake.valid, source, FILE_NAME) == VALID_LINES
    assert records(lake.invalid, source, FILE_NAME) == INVALID_LINES
    raw_df = read_parquet(spark, f"{lake.raw}/{source}/product_catalog.parquet")
    assert raw_df.columns == ["id", "Extra field", "IMAGE"]
    assert bag(raw_df) == Counter(
        [("010", " a ", "x.jpg"), ("2", "b", None), ("2", "b", None), ("3", "c", " ")]
    )
    assert Path(lake.archive, source, FILE_NAME).read_bytes() == CONTENT
    assert not Path(lake.ingress, FILE_NAME).exists()


def test_file_is_copied_split_logged_and_archived(spark, lake, caplog):
    write_file(lake.ingress, FILE_NAME, CONTENT)
    with caplog.at_level(logging.INFO, "lakedock"):
        result = ingest_file(spark, lake, "shop")
    assert (result.status, result.n_rows) == (
        "ok",
        {"raw": 4, "valid": 2, "invalid": 2},
    )
    assert_ingested(spark, lake)
    assert caplog.messages == [
        f"STARTING: shop/{FILE_NAME}",
        "SUCCESS: raw 4 rows",
        "SUCCESS: valid 2 rows",
        "SUCCESS: invalid 2 rows",
        "SUCCESS: archive",
        "END",
    ]


def test_file_name_is_ingested_once_per_source(spark, lake, caplog):
    write_file(lake.ingress, FILE_NAME, CONTENT)
    ingest_file(spark, lake, "shop")
    write_file(lake.ingress, FILE_NAME, CONTENT + b"4,new,y.jpg\r\n")
    folders = (lake.ingress, lake.raw, lake.valid, lake.invalid, lake.archive)
    before = snapshot_files(*folders)
    with caplog.at_level(logging.INFO, "lakedock"):
        assert ingest_file(spark, lake, "shop").status == "skipped"
    assert snapshot_files(*folders) == before
    assert any(message.startswith("ABORTING: ") for message in caplog.messages)

    assert ingest_file(spark, lake, "other [1]").n_rows["valid"] == 3
    assert records(lake.valid, "shop", FILE_NAME) == VALID_LINES


@pytest.mark.parametrize("stage", ["raw", "valid", "invalid"])
def test_retry_after_failure_matches_clean_run(spark, lake, stage):
    write_file(
        lake.ingress, FILE_NAME, CONTENT + b"9,withdrawn before the retry,y.jpg\r\n"
    )
    with pytest.raises(Exception, match="offline"):
        ingest_file(spark, with_unreachable_folder(lake, stage), "shop")
    assert Path(lake.ingress, FILE_NAME).exists() and not Path(lake.archive).exists()
    failed_events = read_audit(spark, lake.audit).filter("status = 'failed'").collect()
    assert [(event.stage, "offline" in event.detail) for event in failed_events] == [
        (stage, True)
    ]

    write_file(lake.ingress, FILE_NAME, CONTENT)
    ingest_file(spark, lake, "shop")
    assert_ingested(spark, lake)


@pytest.mark.parametrize(
    "content", ["id,name\n1,a\n", "id, image\n1,a\n", "image,Image\n1,a\n", ""]
)
def test_invalid_header_fails_before_any_write(spark, lake, content):
    write_file(lake.ingress, FILE_NAME, content)
    with pytest.raises(AnalysisException):
        ingest_file(spark, lake, "shop")
    assert not snapshot_files(lake.raw, lake.valid, lake.invalid, lake.archive)


def test_file_replaced_during_run_is_not_archived_until_reingested(
    spark, lake, monkeypatch
):
    write_file(lake.ingress, FILE_NAME, "id,image\n1,old.jpg\n")

    def replace_input_then_write(*args):
        write_file(lake.ingress, FILE_NAME, CONTENT)
        return write_csv(*args)

    with monkeypatch.context() as patch, pytest.raises(
        OSError, match="changed during the run"
    ):
        patch.setattr(single_file, "write_csv", replace_input_then_write)
        ingest_file(spark, lake, "shop")
    ingest_file(spark, lake, "shop")
    assert_ingested(spark, lake)


def test_missing_file_raises(spark, lake):
    with pytest.raises(AnalysisException, match="PATH_NOT_FOUND"):
        ingest_file(spark, lake, "shop")


@pytest.mark.parametrize(
    ("source", "name"),
    [
        ("", FILE_NAME),
        ("..", FILE_NAME),
        ("a/b", FILE_NAME),
        ("shop", ""),
        ("shop", ".."),
    ],
)
def test_rejects_unsafe_path_components(spark, lake, source, name):
    with pytest.raises(ValueError):
        ingest_file(spark, lake, source, name)


def test_rejects_overlapping_input_and_output_paths(spark, lake, tmp_path):
    with pytest.raises(ValueError, match="apart"):
        replace(lake, valid=f"{lake.archive}/")
    input_file = write_file(tmp_path, "in/a.csv", "id\n1\n")
    with pytest.raises(ValueError, match="would replace"):
        convert(spark, str(input_file), f"file:{tmp_path}/in/")
    assert input_file.exists()


def test_empty_outputs_are_single_header_only_files(spark, lake):
    write_file(lake.ingress, "a.csv", "id,image\n")
    ingest_file(spark, lake, "shop", "a.csv", single_file=True)
    for zone in (lake.valid, lake.invalid):
        assert [path.read_text() for path in list_data_files(zone)] == ["id,image\n"]


def test_supports_custom_rule_and_uri_paths(spark, lake, tmp_path):
    write_file(lake.ingress, FILE_NAME, CONTENT)
    result = ingest_file(
        spark,
        lake.under(f"file://{tmp_path}/lake/"),
        "shop",
        rule=col("image").endswith(".jpg"),
    )
    assert result.n_rows == {"raw": 4, "valid": 1, "invalid": 3}


def test_flagged_retry_removes_stale_flag_partition(spark, lake, tmp_path):
    flagged_path = str(tmp_path / "flagged")
    write_file(lake.ingress, FILE_NAME, CONTENT)
    # Put a file at the path of the source's archive directory so that the archive step fails.
    blocking_file = write_file(lake.archive, "shop", "")
    with pytest.raises(Exception, match="shop"):
        ingest_file_flagged(spark, lake, "shop", flagged_path)
    assert records(flagged_path, "shop", FILE_NAME, "flag=valid") == VALID_LINES
    assert records(flagged_path, "shop", FILE_NAME, "flag=invalid") == INVALID_LINES

    blocking_file.unlink()
    write_file(lake.ingress, FILE_NAME, "id,image\n1,x.jpg\n")
    assert ingest_file_flagged(spark, lake, "shop", flagged_path).n_rows == {
        "raw": 1,
        "flagged": 1,
    }
    assert records(flagged_path, header="id,image") == ["1,x.jpg"]
    assert Path(lake.archive, "shop", FILE_NAME).exists()


def test_convert_overwrites_previous_output(spark, tmp_path):
    target = str(tmp_path / "copy")
    convert(spark, str(write_file(tmp_path, "old.csv", "a\n1\n2\n")), target)
    converted_df = convert(
        spark, str(write_file(tmp_path, "new.csv", "id,price\n007,1.50\n")), target
    )
    assert (converted_df.dtypes, bag(converted_df)) == (
        [("id", "string"), ("price", "string")],
        Counter([("007", "1.50")]),
    )


def test_very_wide_row_is_truncated_to_header_columns(spark, lake):
    write_file(
        lake.ingress, "product_catalog.csv", f"id,image\n1,a.jpg{',' * 21_000}\n2,\n"
    )
    assert ingest_file(spark, lake, "shop").n_rows == {
        "raw": 2,
        "valid": 1,
        "invalid": 1,
    }
