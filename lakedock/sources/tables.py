"""Data lake tables, each stored as ``<name>.parquet`` (a file or a directory) under one root directory."""

from __future__ import annotations

from collections.abc import Callable, Sequence
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession

from lakedock.catalog import CATALOG_COLUMNS
from lakedock.sources import storage


def string_schema(columns: Sequence[str]) -> str:
    return ", ".join("`" + name.replace("`", "``") + "` string" for name in columns)


SCHEMAS = {
    "catalog_rows": f"source string, file_name string, delivered_at timestamp_ntz, {string_schema(CATALOG_COLUMNS)}",
    "catalog_lines": "line_no bigint, line string",
    "deliveries": "delivery_id bigint, source string, file_name string, arrived_at timestamp_ntz, header string",
    "delivery_lines": "delivery_id bigint, line_no bigint, line string",
    "export_files": "export_id bigint, source string, file_name string, content binary",
    "archived_files": "source string, file_name string, archived_at timestamp_ntz, n_bytes bigint",
    "run_events": (
        "run_id string, source string, file_name string, stage string, status string, "
        "n_rows bigint, detail string, logged_at timestamp_ntz"
    ),
    "log_lines": "log_id bigint, line_no bigint, line string",
    "feed_rules": "source string, max_invalid_share double, required_columns array<string>",
    "revised_limits": "source string, max_invalid_share double",
    "log_files": "log_id bigint, file_name string",
}

Query = TypeVar("Query", bound=Callable[..., DataFrame])

TABLE_QUERIES: dict[str, Callable[..., DataFrame]] = {}


def table_path(tables_dir: str, name: str) -> str:
    return storage.join(tables_dir, f"{name}.parquet")


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.schema(SCHEMAS[name]).parquet(
        storage.escape_glob(table_path(tables_dir, name))
    )


def table_query(query: Query) -> Query:
    """Register ``query``, which takes a session and a tables directory, with the CLI under its function name."""
    TABLE_QUERIES[query.__name__] = query
    return query
