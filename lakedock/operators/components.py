"""Connected components by randomised contraction (Bögeholz, Brand and Todor, ICDE 2020).

Each iteration maps every node to a representative (``leader``) in its component and rewrites the edges
between representatives. Choosing the neighbour with the lowest hash shrinks the graph by a constant factor,
so a chain of any length takes O(log n) iterations, each cheaper than the last. Tasks also follow transitive
connections within each batch of edges, which saves most iterations once the graph is small.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    greatest,
    least,
    lit,
    min_by,
    xxhash64,
)

from lakedock.operators.skew import salted_join
from lakedock.session import Scratch, materialize, materialize_with_metrics


def _normalize_edges(edges: DataFrame) -> tuple[DataFrame, int]:
    """Drop self-loops and deduplicate edges regardless of direction. Return the edges and their count."""
    non_loop_edges = edges.filter(col("a") != col("b"))
    distinct_edges = non_loop_edges.select(
        least("a", "b").alias("a"), greatest("a", "b").alias("b")
    ).distinct()
    materialized_edges, metrics = materialize_with_metrics(
        distinct_edges, "edges", n_edges=count("*")
    )
    return materialized_edges, metrics["n_edges"]


def _find_local_roots(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Map each node to the lowest-hash node it is connected to within its batch of edges."""
    for batch in batches:
        endpoints = pa.concat_arrays([batch["a"], batch["b"]]).dictionary_encode()
        nodes = endpoints.dictionary
        codes = endpoints.indices.to_numpy()
        hashes = np.empty(len(nodes), np.int64)
        hashes[codes] = pa.concat_arrays([batch["hash_a"], batch["hash_b"]]).to_numpy()

        # Union-find with nodes indexed in hash order: link each tree to its lowest neighbour, then compress paths.
        hash_order = np.argsort(hashes)
        a, b = np.split(np.argsort(hash_order)[codes], 2)
        root = np.arange(len(nodes))
        while (root[a] != root[b]).any():
            np.minimum.at(
                root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b])
            )
            while (root != root[root]).any():
                root = root[root]
        root_codes = hash_order[root]
        yield pa.record_batch(
            {
                "node": nodes.take(hash_order),
                "hash": hashes[root_codes],
                "leader": nodes.take(root_codes),
            }
        )


def _choose_representatives(edges: DataFrame, seed: int) -> DataFrame:
    node_type = edges.schema["a"].dataType.simpleString()
    hashed_edges = edges.withColumns(
        {f"hash_{endpoint}": xxhash64(lit(seed), endpoint) for endpoint in "ab"}
    )
    local_roots = hashed_edges.mapInArrow(
        _find_local_roots, f"node {node_type}, hash bigint, leader {node_type}"
    )
    return local_roots.groupBy("node").agg(min_by("leader", "hash").alias("leader"))


def _relabel_nodes(
    df: DataFrame, node_col: str, representatives: DataFrame
) -> DataFrame:
    """Replace each node in ``node_col`` with its representative, if it has one."""
    lookup = representatives.select(
        col("node").alias(node_col), col("leader").alias("_leader")
    )
    return (
        df.join(lookup, node_col, "left")
        .withColumn(node_col, coalesce("_leader", node_col))
        .drop("_leader")
    )


def connected_components(edges: DataFrame) -> DataFrame:
    """Label the nodes of the undirected ``edges`` (columns ``a`` and ``b``) with their component.

    Returns ``node``, ``component`` (its smallest node) and ``component_size`` for every node that is
    connected to another one. Each iteration is materialized to shared storage, which truncates the lineage
    and lets adaptive query execution split skewed joins when one node represents a large part of the graph.
    """
    with Scratch(edges.sparkSession) as scratch:
        edges, n_edges = _normalize_edges(edges)
        mappings: list[DataFrame] = []
        while n_edges or not mappings:
            representatives = materialize(
                _choose_representatives(edges, seed=len(mappings)), "leaders"
            )
            edges, n_edges = _normalize_edges(
                _relabel_nodes(
                    _relabel_nodes(edges, "a", representatives), "b", representatives
                )
            )
            mappings.append(representatives)

        roots = mappings.pop()
        while mappings:
            roots = _relabel_nodes(mappings.pop(), "leader", roots)
            roots = materialize(roots, "roots") if mappings else roots
        roots = scratch.keep(roots, "roots")
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), count("*").alias("component_size")
    )
    return salted_join(roots, components, ["leader"]).select(
        "node", "component", "component_size"
    )


# Pickle _find_local_roots by value, so that executors don't need this package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])
