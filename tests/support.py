"""Shared test helpers."""

from __future__ import annotations

import dataclasses
import inspect
import itertools
import uuid
from collections import Counter
from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager
from datetime import datetime
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from lakedock import Lake, read_sides
from lakedock.catalog import CATALOG_COLUMNS, RAW_COLUMNS
from lakedock.session import overriding
from lakedock.sources.tables import SCHEMAS

HEADER = ",".join(CATALOG_COLUMNS)
CONTROL_AND_SPACE_CHARS = "".join(map(chr, range(0x21)))

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def create_arrow_table(rows: Iterable[tuple], schema: str) -> pa.Table:
    fields = (field.replace("`", "").split() for field in schema.split(", "))
    arrow_schema = pa.schema(
        [(name, _ARROW_TYPES[data_type]) for name, data_type in fields]
    )
    return pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )


def create_df(spark: SparkSession, rows: Iterable[tuple], schema: str) -> DataFrame:
    return spark.createDataFrame(create_arrow_table(rows, SCHEMAS.get(schema, schema)))


def write_tables(folder: Path, **tables: list[tuple]) -> str:
    """Write every table in ``SCHEMAS`` to ``folder`` as Parquet; tables with no rows given are written empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name, schema in SCHEMAS.items():
        pq.write_table(
            create_arrow_table(tables.get(name, []), schema), folder / f"{name}.parquet"
        )
    return str(folder)


def make_raw_row(**overrides: object) -> tuple:
    defaults = {
        "source": "shop",
        "file_name": "a.csv",
        "delivered_at": datetime(2024, 1, 1),
    }
    return tuple({**defaults, **overrides}.get(name) for name in RAW_COLUMNS)


def bag(rows: DataFrame | pa.Table) -> Counter:
    """Return the rows as a multiset of tuples, normalizing NaN values so they compare equal."""
    table = rows.toArrow() if isinstance(rows, DataFrame) else rows
    columns = [
        ["NaN" if value != value else value for value in column.to_pylist()]
        for column in table.columns
    ]
    return Counter(zip(*columns))


def load_equivalent_sql(query: Callable[..., DataFrame]) -> str | None:
    """Load the query's DuckDB SQL from ``sql/<name>.sql`` next to its module, or None if it has no SQL equivalent."""
    path = Path(inspect.getfile(query)).parent / "sql" / f"{query.__name__}.sql"
    return path.read_text(encoding="utf-8") if path.exists() else None


def run_duckdb_query(sql: str, tables: str) -> pa.Table:
    with duckdb.connect() as connection:
        for name in SCHEMAS:
            if not (path := Path(tables, f"{name}.parquet")).exists():
                continue
            connection.execute(
                f"CREATE VIEW {name} AS SELECT * FROM '{path / '*.parquet' if path.is_dir() else path}'"
            )
        return connection.sql(sql).to_arrow_table()


def assert_matches_sql(result_df: DataFrame, sql: str, tables: str) -> None:
    expected = run_duckdb_query(sql, tables)
    assert result_df.columns == expected.column_names
    assert bag(result_df) == bag(expected)


def published(value: str | None) -> str | None:
    return (value or "").strip(CONTROL_AND_SPACE_CHARS) or None


def write_file(folder: str | Path, name: str, content: str | bytes) -> Path:
    path = Path(folder, name)
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content.encode() if isinstance(content, str) else content)
    return path


def make_catalog_csv(*products: tuple[str, str]) -> str:
    """Build CSV content with the standard header and one row per product, populating only the ID and image."""
    return "".join(
        [
            f"{HEADER}\n",
            *(f"{product_id},,,,,,{image}\n" for product_id, image in products),
        ]
    )


def list_data_files(folder: str | Path) -> list[Path]:
    return sorted(path for path in Path(folder).rglob("part-*") if path.is_file())


def snapshot_files(*folders: str | Path) -> dict[Path, tuple[int, bytes]]:
    """Map each file to its modification time and content, so tests can detect changes."""
    paths = (
        path for folder in folders for path in Path(folder).rglob("*") if path.is_file()
    )
    return {path: (path.stat().st_mtime_ns, path.read_bytes()) for path in paths}


def with_unreachable_folder(lake: Lake, folder: str) -> Lake:
    """Return a copy of ``lake`` with the given folder pointing to unreachable storage."""
    return dataclasses.replace(lake, **{folder: f"offline://storage/{folder}"})


@contextmanager
def session_settings(spark: SparkSession, settings: dict[str, str]) -> Iterator[None]:
    with ExitStack() as stack:
        for name, value in settings.items():
            stack.enter_context(overriding(spark, name, value))
        yield


class Stop(Exception):
    """Raised to simulate a job crash."""


@contextmanager
def stopping_at(
    owner: object, function: str, call: int = 1, after: bool = False
) -> Iterator[None]:
    """Inject a crash at call number ``call`` of ``function``, or right ``after`` it, and assert the block raises it."""
    original = getattr(owner, function)
    call_counter = itertools.count(1)

    def inject_crash(*args: object, **kwargs: object) -> object:
        if next(call_counter) != call:
            return original(*args, **kwargs)
        if after:
            original(*args, **kwargs)
        raise Stop

    with mock.patch.object(owner, function, inject_crash), pytest.raises(Stop):
        yield


@contextmanager
def mounted(spark: SparkSession, folder: Path) -> Iterator[str]:
    """Mount ``folder`` as a ViewFS file system defined only in the session config, and yield its URI."""
    folder.mkdir(parents=True, exist_ok=True)
    mount_table = f"store{uuid.uuid4().hex}"
    with overriding(
        spark, f"fs.viewfs.mounttable.{mount_table}.link./bucket", f"file:{folder}"
    ):
        yield f"viewfs://{mount_table}/bucket"


def timestamped_file_name(tag: object) -> str:
    return f"product_catalog_{tag}.csv"


def sides(spark: SparkSession, lake: Lake) -> Counter:
    return bag(
        read_sides(spark, lake).select("source", "file_name", "product_id", "flag")
    )


def listing(folder: str | Path) -> set[str]:
    return {str(path.relative_to(folder)) for path in snapshot_files(folder)}


def get_executed_plan(rows: DataFrame) -> str:
    return rows._jdf.queryExecution().executedPlan().toString()
