from collections import Counter

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import col, when

from lakedock import (
    Layout,
    has_image,
    read_parquet,
    required,
    split,
    split_cached,
    with_flag,
    write_csv,
    write_parquet,
)
from lakedock.functions.rules import validity_counts
from lakedock.sources.sinks import SINGLE_FILE_LAYOUT
from tests.support import bag, list_data_files, create_df

ROWS = [
    (1, "a.jpg"),
    (1, "a.jpg"),
    (2, None),
    (None, ""),
    (None, None),
    (3, " "),
    (4, "NULL"),
]


@pytest.fixture
def rows(spark):
    return create_df(spark, ROWS, "id int, image string")


def create_numbered_df(spark, n_rows, n_partitions):
    image = when(col("id") % 8 != 0, "x.jpg")
    return spark.range(n_rows, numPartitions=n_partitions).withColumn("image", image)


def count_records_per_file(folder):
    return [len(path.read_text().splitlines()) - 1 for path in list_data_files(folder)]


def test_only_null_counts_as_missing(rows):
    assert bag(split(rows, has_image()).invalid) == Counter([(2, None), (None, None)])


@pytest.mark.parametrize(
    "make_rule",
    [has_image, required, lambda: required("ID", "image"), lambda: col("id") > 1],
)
def test_split_preserves_all_rows_and_matches_flags_and_counts(rows, make_rule):
    rule = make_rule()
    valid, invalid = map(bag, split(rows, rule))
    assert valid + invalid == Counter(ROWS)
    flagged_df = with_flag(rows, rule)
    assert bag(flagged_df.filter("flag = 'valid'").drop("flag")) == valid
    assert bag(flagged_df.filter("flag = 'invalid'").drop("flag")) == invalid
    assert tuple(rows.agg(*validity_counts(rule)).first()) == (
        len(ROWS),
        valid.total(),
        invalid.total(),
    )


def test_required_supports_special_characters_in_column_name(rows):
    assert (
        split(rows.toDF("id", "photo.`url`"), required("photo.`url`")).invalid.count()
        == 2
    )


def test_existing_flag_column_is_not_overwritten(rows):
    with pytest.raises(ValueError, match="flag"):
        with_flag(rows.withColumnRenamed("id", "FLAG"), has_image())


def test_split_cached_unpersists_only_its_own_cache(spark):
    df = create_numbered_df(spark, 16, 2)
    with pytest.raises(KeyError), split_cached(df, has_image()) as split_result:
        assert df.is_cached
        assert (split_result.valid.count(), split_result.invalid.count()) == (14, 2)
        raise KeyError
    assert not df.is_cached
    with split_cached(df.cache(), has_image()):
        pass
    assert df.is_cached
    df.unpersist()


def test_each_task_writes_its_own_file_by_default(spark, tmp_path):
    assert write_csv(create_numbered_df(spark, 100, 4), str(tmp_path)) == 100
    assert count_records_per_file(tmp_path) == [25] * 4


@pytest.mark.parametrize("write", [write_csv, write_parquet])
def test_single_file_layout_overwrites_previous_output(spark, tmp_path, write):
    write(create_numbered_df(spark, 100, 4), str(tmp_path))
    assert (
        write(create_numbered_df(spark, 40, 4), str(tmp_path), SINGLE_FILE_LAYOUT) == 40
    )
    assert len(list_data_files(tmp_path)) == 1


def test_respects_max_rows_per_file(spark, tmp_path):
    write_csv(
        create_numbered_df(spark, 100, 1), str(tmp_path), Layout(max_rows_per_file=30)
    )
    assert sorted(count_records_per_file(tmp_path)) == [10, 30, 30, 30]


def test_empty_dataframe_writes_header_only_file(spark, tmp_path):
    assert (
        write_csv(create_numbered_df(spark, 100, 4).filter("id < 0"), str(tmp_path))
        == 0
    )
    assert [path.read_text() for path in list_data_files(tmp_path)] == ["id,image\n"]


def test_files_are_balanced_even_if_every_eighth_row_is_invalid(spark, tmp_path):
    write_csv(
        with_flag(create_numbered_df(spark, 16_000, 1), has_image()),
        str(tmp_path),
        Layout(folders=["flag"], n_files=8),
    )
    for flag, n_rows in (("valid", 14_000), ("invalid", 2000)):
        row_counts = count_records_per_file(tmp_path / f"flag={flag}")
        assert (len(row_counts), sum(row_counts)) == (8, n_rows)
        assert max(row_counts) < n_rows / 4
    assert all(
        path.read_text().startswith("id,image\n") for path in list_data_files(tmp_path)
    )


@pytest.mark.parametrize(
    ("replaces", "n_valid", "n_invalid"),
    [("all", 1, 0), ("folders", 1, 2), ("nothing", 15, 2)],
)
def test_full_overwrite_partition_overwrite_and_append_modes(
    spark, tmp_path, replaces, n_valid, n_invalid
):
    flagged_df = with_flag(create_numbered_df(spark, 16, 2), has_image())
    layout = Layout(folders=["flag"], replaces=replaces)
    write_parquet(flagged_df, str(tmp_path / "out"), layout)
    write_parquet(flagged_df.filter("id = 1"), str(tmp_path / "out"), layout)
    assert bag(read_parquet(spark, str(tmp_path / "out")).select("flag")) == Counter(
        {("valid",): n_valid, ("invalid",): n_invalid}
    )


@pytest.mark.parametrize(
    "layout", [Layout(), Layout(folders=["flag"], n_files=3, replaces="folders")]
)
def test_task_retry_does_not_duplicate_or_double_count_rows(spark, tmp_path, layout):
    def fail_during_first_attempt(batches):
        for index, batch in enumerate(batches):
            if index == 2 and TaskContext.get().attemptNumber() == 0:
                raise OSError("made-up loss of an executor")
            yield batch

    df = with_flag(create_numbered_df(spark, 50_000, 2), has_image())
    assert (
        write_parquet(
            df.mapInArrow(fail_during_first_attempt, df.schema),
            str(tmp_path / "out"),
            layout,
        )
        == 50_000
    )
    assert bag(read_parquet(spark, str(tmp_path / "out"))) == bag(df)


@pytest.mark.parametrize(
    "options",
    [
        {"n_files": 0},
        {"max_rows_per_file": -1},
        {"n_files": 2, "gather": True},
        {"replaces": "folder"},
    ],
)
def test_rejects_invalid_layout_options(options):
    with pytest.raises(ValueError):
        Layout(**options)
