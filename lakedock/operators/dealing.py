"""Repartition rows evenly across a fixed number of tasks, for example to write that many files."""

from __future__ import annotations

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import spark_partition_id
from pyspark.sql.types import (
    BinaryType,
    BooleanType,
    DateType,
    NumericType,
    StringType,
    TimestampNTZType,
    TimestampType,
)

# Compression tasks per output partition. Each reads less shuffle data than the downstream task for that partition.
_PACK_TASKS_PER_PARTITION = 8

# Types that round-trip through Arrow and Parquet unchanged.
_PACKABLE_TYPES = (
    StringType,
    BinaryType,
    BooleanType,
    NumericType,
    DateType,
    TimestampType,
    TimestampNTZType,
)


def repartition_compressed(df: DataFrame, n_partitions: int) -> DataFrame:
    """Repartition like ``df.repartition(n_partitions)``, using columnar compression for the final shuffle.

    Partition size grows with the table regardless of cluster size, and shuffled rows are several times larger
    than in Parquet. Rows are therefore first distributed round-robin to more tasks, each of which compresses
    them and sends them all to one output partition that stays the same on retry. DataFrames with unsupported
    column types fall back to a plain repartition.
    """
    if not all(isinstance(field.dataType, _PACKABLE_TYPES) for field in df.schema):
        return df.repartition(n_partitions)

    def compress_batches(batches):
        for batch in batches:
            sink = pa.BufferOutputStream()
            pq.write_table(
                pa.Table.from_batches([batch]),
                sink,
                compression="zstd",
                write_statistics=False,
            )
            yield pa.record_batch(
                {"parcel": pa.array([sink.getvalue().to_pybytes()], pa.binary())}
            )

    def decompress_batches(batches):
        for batch in batches:
            for payload in batch["parcel"]:
                yield from pq.ParquetFile(pa.BufferReader(payload.as_buffer())).read(
                    use_threads=False
                ).to_batches()

    # Rename columns by position, since Spark may parse header names as nested field paths or find them ambiguous.
    renamed_df = df.toDF(*(f"_{position}" for position in range(len(df.columns))))
    compressed_df = renamed_df.repartition(
        n_partitions * _PACK_TASKS_PER_PARTITION
    ).mapInArrow(compress_batches, "parcel binary")
    partitioned_df = compressed_df.withColumn(
        "part", spark_partition_id() % n_partitions
    ).repartitionById(n_partitions, "part")
    return partitioned_df.mapInArrow(decompress_batches, renamed_df.schema).toDF(
        *df.columns
    )
