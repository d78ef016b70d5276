"""Reading text files with line numbers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, explode, least, lit, posexplode, sequence, when

from lakedock.operators.running import RunningSum, with_running_aggregates
from lakedock.session import materialize
from lakedock.sources.files import BLOCK_BYTES, read_line_blocks


def read_numbered_lines(
    files_df: DataFrame, block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return ``path``, ``line_no`` (1-based) and ``line`` for each line of the listed files, regardless of file name.

    LF is the only line terminator, so CRs and byte-order marks are preserved. Large files are read and numbered
    in blocks. The result is backed by an intermediate table.
    """
    block_starts = when(
        col("n_bytes") > 0, sequence(lit(0), col("n_bytes") - 1, lit(block_bytes))
    )
    blocks_df = files_df.select(
        "path", "n_bytes", explode(block_starts).alias("start")
    ).select("path", "start", least(col("start") + block_bytes, "n_bytes").alias("end"))
    block_lines_df = materialize(read_line_blocks(blocks_df), "lines")
    line_counts_df = block_lines_df.select(
        "path", "start", "n_lines", lit(None).cast("int").alias("block")
    )
    offsets_df = with_running_aggregates(
        line_counts_df, ["path"], ["start"], {"n_before": RunningSum(col("n_lines"))}
    )
    return (
        block_lines_df.join(
            offsets_df.select("path", "start", "n_before"), ["path", "start"]
        )
        .select("path", "n_before", posexplode("lines").alias("place", "line"))
        .select("path", (col("n_before") + col("place") + 1).alias("line_no"), "line")
    )
