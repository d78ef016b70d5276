"""Tests that writing a fixed number of files distributes rows like repartition() but shuffles far fewer bytes."""

import pytest
from pyspark.sql.functions import col, concat, lit, pmod, xxhash64

from lakedock import Layout, read_parquet, write_csv, write_parquet
from tests.support import bag, list_data_files, session_settings


def get_last_shuffle_bytes(df):
    plan = df._jdf.queryExecution().executedPlan()
    plan.execute().count()
    while plan.nodeName() != "Exchange":
        plan = plan.children().head()
    return plan.metrics().apply("shuffleBytesWritten").value()


def products(spark, n_rows):
    text_columns = {
        f"text{n}": concat(lit("value "), pmod(xxhash64("id", lit(n)), 50))
        for n in range(6)
    }
    return spark.range(n_rows, numPartitions=1).withColumns(text_columns)


def test_writing_few_files_compresses_shuffle_data(spark, tmp_path, monkeypatch):
    df, written_dfs = products(spark, 40_000), []
    original_observe = type(df).observe
    monkeypatch.setattr(
        type(df),
        "observe",
        lambda self, *args: written_dfs.append(self) or original_observe(self, *args),
    )
    assert write_csv(df, str(tmp_path), Layout(n_files=2)) == 40_000
    with session_settings(spark, {"spark.sql.adaptive.enabled": "false"}):
        assert (
            get_last_shuffle_bytes(written_dfs[0].select("*"))
            < get_last_shuffle_bytes(df.repartition(2)) / 2
        )


def test_output_files_match_plain_repartition(spark, tmp_path):
    df = products(spark, 1003)
    write_csv(df, str(tmp_path / "dealt"), Layout(n_files=3))
    write_csv(df.repartition(3), str(tmp_path / "plain"))
    actual, expected = (
        sorted(
            sorted(path.read_text().splitlines())
            for path in list_data_files(tmp_path / name)
        )
        for name in ("dealt", "plain")
    )
    assert len(actual) == 3 and actual == expected


@pytest.mark.parametrize("nested", [[], ["map('a', array(id)) AS nested"]])
def test_repartitioning_preserves_schema_and_values(spark, tmp_path, nested):
    # Synthetic data: invalid UTF-8 and edge-case values for each type.
    df = spark.range(5).selectExpr(
        "id",
        "IF(id = 0, NULL, CAST(X'ff00c3' AS string)) AS `a.b c`",
        "IF(id = 1, NULL, id = 2) AS flag",
        "CAST(id AS tinyint) AS small",
        "IF(id = 2, double('NaN'), double('-Infinity')) AS ratio",
        "CAST(id / 7 AS decimal(38, 30)) AS price",
        "DATE '9999-12-31' AS day",
        "TIMESTAMP '2024-03-31 01:30:00.000001' AS instant",
        "TIMESTAMP_NTZ '2024-03-31 02:30:00' AS local",
        *nested,
    )
    with session_settings(spark, {"spark.sql.session.timeZone": "Europe/Paris"}):
        write_parquet(df, str(tmp_path), Layout(n_files=2))
        actual_df = read_parquet(spark, str(tmp_path))
        binary_columns = [
            col(f"`{name}`").cast("string").cast("binary") for name in df.columns
        ]
        assert actual_df.dtypes == df.dtypes
        assert bag(actual_df.select(binary_columns)) == bag(df.select(binary_columns))
