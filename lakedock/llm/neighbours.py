"""Approximate nearest neighbour search over learned partitions.

A ``routing.Router`` is fitted on a bounded sample. Each vector is assigned to its most probable partition, and each
query probes its several most probable partitions, which are scanned exhaustively. Comparisons run in blocks with a
bounded number of vectors and queries, so a skewed partition is spread across many tasks.

An index can be saved and reloaded, extended with new rows without refitting, and have its number of probes tuned
against the full dataset.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_max,
    array_min,
    avg,
    ceil,
    col,
    collect_set,
    count,
    desc,
    explode,
    get,
    greatest,
    lit,
    pmod,
    posexplode,
    sequence,
    sort_array,
    when,
    xxhash64,
)

from lakedock.llm.routing import Router, fit_router
from lakedock.llm.words import unflatten_bytes, sizes_to_offsets
from lakedock.operators.ranking import top_n_per_key
from lakedock.session import materialize, materialize_with_metrics
from lakedock.sources import storage
from lakedock.sources.readers import create_small_df, read_parquet

_BLOCK_KEY = ["partition", "row_block", "query_block"]
_NEIGHBOUR_SCHEMA = pa.schema(
    {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
)
_SAVED_MODEL_SCHEMA = "router binary, sizes array<bigint>, row_schema string"
_MAX_DISTANCES_PER_BATCH = 2**21
_MIN_BLOCK_ROWS = 64


def _filter_valid_vectors(vectors: DataFrame) -> DataFrame:
    """Keep rows with a non-null id and a finite, non-zero vector that has no null elements."""
    vector = col("embedding")
    # Spark orders NaN above every other value, including infinity.
    max_abs = greatest(F.abs(array_min(vector)), F.abs(array_max(vector)))
    has_no_nulls = get(sort_array(vector), 0).isNotNull()
    is_valid = (
        col("vec_id").isNotNull()
        & has_no_nulls
        & (max_abs > 0)
        & (max_abs < float("inf"))
    )
    return vectors.select(col("vec_id").cast("bigint"), "embedding").filter(is_valid)


def _deduplicate_queries(queries: DataFrame) -> DataFrame:
    return (
        _filter_valid_vectors(queries)
        .groupBy("vec_id")
        .agg(F.min("embedding").alias("embedding"))
    )


def _to_matrix(vectors: pa.Array | pa.ChunkedArray, dim: int) -> np.ndarray:
    return np.asarray(pc.list_flatten(vectors), np.float64).reshape(len(vectors), dim)


def _position_in_group(sorted_groups: np.ndarray) -> np.ndarray:
    return np.arange(len(sorted_groups)) - np.searchsorted(sorted_groups, sorted_groups)


def _route_vectors(
    vectors: DataFrame,
    router: Router,
    partitioner: Callable[[np.ndarray], pa.ListArray],
) -> DataFrame:
    """Add a ``partitions`` column. Vectors whose dimension differs from the router's go to partition ``-dimension``."""
    dim = len(router.centre)

    def route(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            matches_dim = pc.equal(pc.list_value_length(batch["embedding"]), dim)
            matched = batch.filter(matches_dim)
            mismatched = batch.filter(pc.invert(matches_dim))
            yield matched.append_column(
                "partitions", partitioner(_to_matrix(matched["embedding"], dim))
            )
            fallback_ids = pc.negate(pc.list_value_length(mismatched["embedding"]))
            yield mismatched.append_column(
                "partitions",
                pa.ListArray.from_arrays(np.arange(len(mismatched) + 1), fallback_ids),
            )

    return vectors.mapInArrow(
        route, vectors.withColumn("partitions", lit(None).cast("array<int>")).schema
    )


def _assign_partitions(rows: DataFrame, router: Router) -> tuple[DataFrame, np.ndarray]:
    """Return ``rows`` materialized with their most probable ``partition``, and the row count of each partition."""

    def select_top_partition(vectors: np.ndarray) -> pa.ListArray:
        return pa.ListArray.from_arrays(
            np.arange(len(vectors) + 1),
            router.logits(vectors).argmax(axis=1).astype(np.int32),
        )

    assigned = (
        _route_vectors(rows, router, select_top_partition)
        .withColumn("partition", explode("partitions"))
        .drop("partitions")
    )
    assigned = materialize(assigned, "index")
    sizes = np.zeros(router.n_partitions, np.int64)
    for partition, size in (
        assigned.filter(col("partition") >= 0).groupBy("partition").count().collect()
    ):
        sizes[partition] = size
    return assigned, sizes


def _select_candidates(
    queries: np.ndarray, rows: np.ndarray, n: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return (query, row) index pairs that include each query's ``n`` nearest rows, allowing for rounding error."""
    queries, rows = queries - rows[0], rows - rows[0]
    squared_norms = (queries**2).sum(axis=1)[:, None] + (rows**2).sum(axis=1)
    squared_dists = squared_norms - 2 * queries @ rows.T
    tolerance = squared_norms * (rows.shape[1] + 8) * 2.0**-50 + 1e-300
    upper_bound = np.partition(squared_dists + tolerance, n - 1)[:, n - 1 : n]
    return np.nonzero(~(squared_dists - tolerance > upper_bound))


def _find_nearest_in_block(
    queries: pa.Table, rows: pa.Table, k: int
) -> Iterator[pa.RecordBatch]:
    dim = len(rows["embedding"][0])
    ids, vectors = rows["vec_id"].to_numpy(), _to_matrix(rows["embedding"], dim)
    query_ids = queries["vec_id"].to_numpy()
    query_vectors = _to_matrix(queries["embedding"], dim)
    # Over-fetch so that k candidates remain after excluding rows with the query's own id.
    n_candidates = k + np.unique_counts(ids).counts.max()
    # Among identical vectors only the smallest ids can be returned, so skip comparing the remaining duplicates.
    duplicate_group = (
        unflatten_bytes(vectors, np.arange(len(ids) + 1) * vectors[0].nbytes)
        .dictionary_encode()
        .indices.to_numpy()
    )
    order = np.lexsort([ids, duplicate_group])
    order = order[_position_in_group(duplicate_group[order]) < n_candidates]
    ids, vectors = ids[order], vectors[order]

    batch_size = max(1, _MAX_DISTANCES_PER_BATCH // len(ids))
    for start in range(0, len(query_vectors), batch_size):
        with np.errstate(over="ignore", invalid="ignore"):
            query_idx, row_idx = _select_candidates(
                query_vectors[start : start + batch_size],
                vectors,
                min(n_candidates, len(ids)),
            )
            is_not_self = query_ids[start + query_idx] != ids[row_idx]
            query_idx, row_idx = start + query_idx[is_not_self], row_idx[is_not_self]
            distances = np.sqrt(
                sum(
                    (query_vectors[query_idx, axis] - vectors[row_idx, axis]) ** 2
                    for axis in range(dim)
                )
            )
        top_k = np.lexsort([ids[row_idx], distances, query_idx])
        top_k = top_k[_position_in_group(query_idx[top_k]) < k]
        yield pa.record_batch(
            [query_ids[query_idx[top_k]], ids[row_idx[top_k]], distances[top_k]],
            _NEIGHBOUR_SCHEMA,
        )


@dataclass(frozen=True)
class NeighbourIndex:
    """An index of materialized ``rows`` with their ``partition``, the ``router``, and its partition ``sizes``."""

    router: Router
    rows: DataFrame
    sizes: np.ndarray

    def search(
        self,
        queries: DataFrame,
        k: int = 10,
        n_probes: int | None = None,
        block_rows: int = 20_000,
    ) -> DataFrame:
        """Return each query's approximate ``k`` nearest rows as ``query_id``, ``rank``, ``vec_id`` and ``score``.

        ``queries`` must have ``vec_id`` and ``embedding`` columns. Rows with the query's own id are excluded. The
        score is the double-precision Euclidean distance between the original vectors. Rank 1 is the nearest, and
        ties are broken by the smaller id. Each query probes ``n_probes`` partitions (by default the router's
        calibrated value), and more if those hold too few rows, so it returns ``k`` rows, or all rows if there are
        fewer. Each task holds about ``block_rows`` rows and as many queries at a time.

        Invalid queries (see ``build_index``) return no rows. For duplicate query ids, the smallest vector is used.
        """
        if k < 1:
            raise ValueError(f"k must be at least 1, not {k}")
        probes = self._probing(_deduplicate_queries(queries), k, n_probes)
        # Split skewed partitions even if they would fit in a single task.
        rows_per_block = min(
            block_rows, max(_MIN_BLOCK_ROWS, 2 * int(self.sizes.mean()))
        )
        row_blocks = self.rows.groupBy("partition").agg(
            ceil(count("*") / rows_per_block).alias("n_row_blocks")
        )
        query_blocks = probes.groupBy("partition").agg(
            ceil(count("*") / block_rows).alias("n_query_blocks")
        )
        partition = col("partition")
        learned_partitions = collect_set(when(partition >= 0, partition))
        blocks, metrics = materialize_with_metrics(
            row_blocks.join(query_blocks, "partition"),
            "blocks",
            learned=learned_partitions,
        )
        rows = self.rows.filter(
            (partition < 0) | partition.isin(list(metrics["learned"]))
        )

        def assign_blocks(
            vectors: DataFrame, salt_col: str, replica_col: str
        ) -> DataFrame:
            salted = vectors.join(blocks, "partition").withColumn(
                salt_col, pmod(xxhash64("vec_id"), f"n_{salt_col}s")
            )
            replicated = salted.withColumn(
                replica_col, explode(sequence(lit(0), col(f"n_{replica_col}s") - 1))
            )
            return replicated.select(
                *(
                    col(name).alias(name)
                    for name in (*_BLOCK_KEY, "vec_id", "embedding")
                )
            )

        def search_block(query_table: pa.Table, row_table: pa.Table) -> pa.Table:
            has_pairs = len(query_table) and len(row_table)
            return pa.Table.from_batches(
                _find_nearest_in_block(query_table, row_table, k) if has_pairs else [],
                _NEIGHBOUR_SCHEMA,
            )

        candidates = (
            assign_blocks(probes, "query_block", "row_block")
            .groupBy(*_BLOCK_KEY)
            .cogroup(
                assign_blocks(rows, "row_block", "query_block").groupBy(*_BLOCK_KEY)
            )
            .applyInArrow(search_block, "query_id bigint, vec_id bigint, score double")
        )
        top_k = top_n_per_key(
            candidates, ["query_id"], [col("score"), col("vec_id")], k
        )
        return top_k.select("query_id", "rank", "vec_id", "score")

    def recall(
        self, queries: DataFrame, k: int = 10, n_probes: int | None = None
    ) -> float:
        """Return the recall of ``search`` against an exhaustive search, or 1 if there are no true neighbours."""
        ground_truth = self.search(queries, k, self.router.n_partitions).select(
            "query_id", "vec_id"
        )
        retrieved = (
            self.search(queries, k, n_probes)
            .select("query_id", "vec_id", lit(1.0).alias("found"))
            .distinct()
        )
        (hit_rate,) = (
            ground_truth.join(retrieved, ["query_id", "vec_id"], "left")
            .fillna(0.0)
            .agg(avg("found"))
            .first()
        )
        return 1.0 if hit_rate is None else hit_rate

    def recall_curve(self, queries: DataFrame, k: int = 10) -> np.ndarray:
        """Return the fraction of true neighbours in the probed partitions for each probe count, from 1 to all.

        Each value is a lower bound on ``recall`` for that probe count, and the whole curve costs one exhaustive
        search. If there are no neighbours, every value is 1.
        """
        n_partitions = self.router.n_partitions
        probes = self._probing(
            _deduplicate_queries(queries), k, n_partitions
        ).withColumnRenamed("vec_id", "query_id")
        ground_truth = self.search(queries, k, n_partitions).join(
            self.rows.select("vec_id", "partition"), "vec_id"
        )
        hits = ground_truth.join(probes.drop("embedding"), ["query_id", "partition"])
        first_hits = hits.groupBy("query_id", "rank").agg(F.min("probe").alias("probe"))
        n_found = np.zeros(n_partitions)
        for probe, n_neighbours in first_hits.groupBy("probe").count().collect():
            n_found[probe] = n_neighbours
        return (
            np.cumsum(n_found) / n_found.sum()
            if n_found.any()
            else np.ones(n_partitions)
        )

    def tuned(
        self, queries: DataFrame, k: int = 10, target_recall: float = 0.97
    ) -> NeighbourIndex:
        """Return a copy of the index with the fewest probes for ``queries`` to reach ``target_recall`` on all rows.

        The router's probe count is calibrated on the sample. A much larger table has closer neighbours and needs
        fewer probes, while out-of-distribution queries may need more. A few hundred representative queries suffice.
        """
        if not 0 < target_recall <= 1:
            raise ValueError(
                f"A recall lies above 0 and up to 1, unlike {target_recall}"
            )
        curve = self.recall_curve(queries, k)
        last_probe = int(np.searchsorted(curve, target_recall))
        return replace(
            self,
            router=replace(
                self.router,
                n_probes=last_probe + 1,
                held_out_recall=float(curve[last_probe]),
            ),
        )

    def with_rows(self, vectors: DataFrame) -> NeighbourIndex:
        """Return a copy with the valid ``vectors`` appended, without reading existing rows or deduplicating ids."""
        rows, sizes = _assign_partitions(_filter_valid_vectors(vectors), self.router)
        return replace(self, rows=self.rows.unionByName(rows), sizes=self.sizes + sizes)

    def save(self, path: str) -> None:
        """Write the index to a new directory for ``load_index``. It cannot be loaded until all rows are written."""
        rows = self.rows.hint("rebalance", "partition")
        rows.write.partitionBy("partition").parquet(storage.join(path, "rows"))
        model = self.router.to_bytes(), self.sizes.tolist(), rows.schema.toDDL()
        create_small_df(rows.sparkSession, [model], _SAVED_MODEL_SCHEMA).write.parquet(
            storage.join(path, "model")
        )

    def _probing(self, queries: DataFrame, k: int, n_probes: int | None) -> DataFrame:
        """Return one row per query and probed ``partition``, with the zero-based ``probe`` index."""
        router, sizes = self.router, self.sizes

        def select_probes(vectors: np.ndarray) -> pa.ListArray:
            ranked = router.ranked(vectors)
            n_rows_before = np.cumsum(sizes[ranked], axis=1) - sizes[ranked]
            is_probed = (
                np.arange(router.n_partitions) < (n_probes or router.n_probes)
            ) | (n_rows_before <= k)
            return pa.ListArray.from_arrays(
                sizes_to_offsets(is_probed.sum(axis=1)),
                ranked[is_probed].astype(np.int32),
            )

        routed = materialize(_route_vectors(queries, router, select_probes), "queries")
        return routed.select(
            "vec_id", "embedding", posexplode("partitions").alias("probe", "partition")
        )


def load_index(spark: SparkSession, path: str) -> NeighbourIndex:
    """Load a saved index. Partition pruning lets a search read vectors from only the partitions it probes."""
    router_bytes, sizes, row_schema = read_parquet(
        spark, storage.join(path, "model")
    ).first()
    rows = read_parquet(spark, storage.join(path, "rows"), row_schema)
    return NeighbourIndex(
        Router.from_bytes(router_bytes), rows, np.array(sizes, np.int64)
    )


def build_index(
    vectors: DataFrame,
    n_partitions: int | None = None,
    sample_size: int = 16_384,
    k: int = 10,
    target_recall: float = 0.97,
) -> NeighbourIndex:
    """Build an index over ``vectors``, which must have a ``vec_id`` and a numeric ``embedding`` array.

    The router is fitted on at most ``sample_size`` rows, sampled by id hash, and only these are collected to the
    driver. Its probe count is calibrated so that held-out sample rows reach ``target_recall`` on their ``k`` nearest
    neighbours: a few probes for clustered vectors, and most partitions for unstructured ones. For a large table,
    increase ``n_partitions`` and sample about a hundred rows per partition.

    Rows are dropped if the id is null, or if the vector is null, empty, all zeros or has a null or non-finite
    element. Vectors are compared only with others of the same dimension, and all but the most common dimension use
    exact search. Duplicate rows are kept, other columns are ignored, and an empty index returns no neighbours.
    """
    rows = _filter_valid_vectors(vectors)
    sample_key = pmod(xxhash64("vec_id"), 2**40) / 2**40
    dim_counts = rows.groupBy(F.size("embedding").alias("length")).count()
    dim, n_rows = dim_counts.orderBy(desc("count"), "length").first() or (1, 1)
    oversampled = rows.filter(
        (F.size("embedding") == dim) & (sample_key < 1.1 * sample_size / n_rows)
    )
    sample = (
        oversampled.orderBy(sample_key, "embedding")
        .limit(sample_size)
        .toArrow()["embedding"]
    )
    router = fit_router(_to_matrix(sample, dim), n_partitions, k, target_recall)
    return NeighbourIndex(router, *_assign_partitions(rows, router))
