"""Reading a single delivered CSV file using its own header, regardless of file name."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, size

from lakedock.functions.headers import parse_header_fields
from lakedock.session import Scratch, materialize
from lakedock.sources import storage
from lakedock.sources.files import BLOCK_BYTES, inspect_files, list_files_recursive
from lakedock.sources.readers import read_csv
from lakedock.sources.record_tasks import SIGNATURE_BYTES, detect_codec
from lakedock.sources.records import (
    FIELDS_COLUMN,
    RecordScan,
    extension_matches_codec,
    is_visible_to_spark,
)


def read_delivery(
    spark: SparkSession, path: str, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Like ``read_csv``, but accept any file name and detect the compression codec from the magic bytes.

    Spark skips names starting with ``_`` or ``.``, cannot open names containing a colon, and infers the codec from
    the extension. Affected files are read by exact path instead, in blocks of ``block_bytes`` unless compressed.
    They are scanned in full up front so that corruption raises here, and their first line must be the header.
    """
    file_name = path.rpartition("/")[2]
    if not storage.is_file(spark, path):
        return read_csv(spark, path)
    if is_visible_to_spark(file_name) and extension_matches_codec(
        file_name, detect_codec(storage.read_first_bytes(spark, path, SIGNATURE_BYTES))
    ):
        return read_csv(spark, path)
    with Scratch(spark):
        listing_df = list_files_recursive(spark, path).withColumn("source", lit(""))
        file_df = inspect_files(listing_df, block_bytes=block_bytes).withColumn(
            "names", parse_header_fields(col("header"))
        )
        file_df = materialize(file_df.withColumn("width", size("names")), "file")
        header_names, error = file_df.select("names", "read_error").first()
        if error or not header_names:
            raise OSError(
                f"Cannot read {path}: {error or 'its first line is no header'}"
            )
        records_df, corrupt_df, corrupt_count = RecordScan(
            file_df, block_bytes=block_bytes
        ).run(lambda df: df)
    if corrupt_count:
        raise OSError(f"Cannot read {path}: {corrupt_df.first().detail}")
    return records_df.select(
        *(
            col(FIELDS_COLUMN)[index].alias(name)
            for index, name in enumerate(_normalize_column_names(header_names))
        )
    )


def _normalize_column_names(header_names: list[str]) -> list[str]:
    """Name columns as Spark's CSV reader does: empty or duplicate names get their 0-based position as a suffix."""
    name_counts = Counter(name.lower() for name in header_names)
    return [
        name if name and name_counts[name.lower()] == 1 else f"{name or '_c'}{index}"
        for index, name in enumerate(header_names)
    ]
