"""Row hashes and order-independent dataset checksums."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, lit, xxhash64

_WIDE_DECIMAL_TYPE = "decimal(38,0)"


def row_hash(*columns: Column) -> Column:
    """Compute a 64-bit row hash that, unlike plain ``xxhash64``, is sensitive to which columns are null."""
    return xxhash64(*columns, *(col.isNull() for col in columns))


def checksum(*columns: Column, copies: Column | None = None) -> Column:
    """Compute an aggregate checksum that is sensitive to row values and duplicate counts, but not to row order.

    ``copies`` weights each row by the number of identical rows it represents.
    """
    hash_value = row_hash(*columns).cast(_WIDE_DECIMAL_TYPE)
    return coalesce(
        F.sum(hash_value if copies is None else hash_value * copies),
        lit(0).cast(_WIDE_DECIMAL_TYPE),
    )
