"""Link 64-bit fingerprints within a given Hamming distance using a binary trie self-join.

The join traverses pairs of nodes and prunes a pair as soon as the Hamming distance between their prefixes exceeds
``max_distance``. To distribute the trie across tasks, the bits are split into ``max_distance + 1`` blocks. By the
pigeonhole principle, linked fingerprints match on at least one block, so they share a subtree in the trie that
branches on that block first. Subtrees that are still too large for a task are split recursively on their varying bits.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bit_and, bit_or, col, count, lit, pmod, xxhash64

from lakedock.llm.corpus import compute_num_groups
from lakedock.session import materialize, materialize_with_metrics

_PAIRS_PER_STEP = 2**16
_LEAVES_PER_TASK = 2**16
_SUBTREE_KEY = ["fixed", "prefix"]


class _TrieForest:
    """Path-compressed binary tries over ``keys``, which must be sorted and distinct within each run of ``tree_ids``.

    A node covers the key range ``[low, high)``, whose keys share all bits outside the node's ``open`` mask. Roots
    are stored first, and a node's children are at indices ``child`` and ``child + 1``.
    """

    def __init__(self, tree_ids: np.ndarray, keys: np.ndarray) -> None:
        unique_keys = np.unique(keys)
        sort_keys = tree_ids * len(unique_keys) + np.searchsorted(unique_keys, keys)
        low = np.flatnonzero(np.diff(tree_ids, prepend=-1))
        high = np.append(low[1:], len(keys))
        self.n_roots = n_nodes = len(low)
        levels = []
        while len(low):
            suffix_mask = keys[low] ^ keys[high - 1]
            for shift in (1, 2, 4, 8, 16, 32):
                suffix_mask |= suffix_mask >> shift
            is_internal = suffix_mask > 0
            levels.append(
                (low, high, suffix_mask, n_nodes + 2 * (np.cumsum(is_internal) - 1))
            )

            low = low[is_internal]
            high = high[is_internal]
            lower_bits = suffix_mask[is_internal] >> 1
            first_right = np.searchsorted(unique_keys, keys[high - 1] & ~lower_bits)
            middle = np.searchsorted(
                sort_keys, tree_ids[low] * len(unique_keys) + first_right
            )
            low = np.column_stack([low, middle]).ravel()
            high = np.column_stack([middle, high]).ravel()
            n_nodes += len(low)
        self.low, self.high, self.open, self.child = map(np.concatenate, zip(*levels))
        self.key = keys[self.low]


def _union_components(root: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (root[a] != root[b]).any():
        np.minimum.at(root, np.maximum(root[a], root[b]), np.minimum(root[a], root[b]))
        while (root != root[root]).any():
            root = root[root]
    return root


def _self_join(tree_ids: np.ndarray, keys: np.ndarray, max_distance: int) -> np.ndarray:
    """Return, for each key, the index of the first key in its connected component within its tree."""
    forest = _TrieForest(tree_ids, keys)
    root = np.arange(len(keys))
    # Keys with the same run id are contiguous and already connected, so node pairs within a run can be skipped.
    run_ids = root
    stack = [(np.arange(forest.n_roots), np.arange(forest.n_roots))]
    while stack:
        a, b = stack.pop()
        if len(a) > _PAIRS_PER_STEP:
            stack += zip(np.array_split(a, 2), np.array_split(b, 2))
            continue
        distances = np.bitwise_count(
            (forest.key[a] ^ forest.key[b]) & ~(forest.open[a] | forest.open[b])
        )
        a = a[distances <= max_distance]
        b = b[distances <= max_distance]
        low_a, low_b = forest.low[a], forest.low[b]
        within_runs = (run_ids[low_a] == run_ids[forest.high[a] - 1]) & (
            run_ids[low_b] == run_ids[forest.high[b] - 1]
        )
        needs_visit = ~(within_runs & (root[low_a] == root[low_b]))
        a, b = a[needs_visit], b[needs_visit]
        a, b = np.where(forest.open[a] >= forest.open[b], (a, b), (b, a))

        is_leaf_pair = forest.open[a] == 0
        if is_leaf_pair.any():
            root = _union_components(
                root, forest.low[a[is_leaf_pair]], forest.low[b[is_leaf_pair]]
            )
            run_ids = np.cumsum(np.diff(root, prepend=-1) != 0)
        a, b = a[~is_leaf_pair], b[~is_leaf_pair]
        if len(a):
            self_child = forest.child[a[a == b]]
            a_child = forest.child[a[a != b]]
            b_node = b[a != b]
            next_a = [self_child, self_child, self_child + 1, a_child, a_child + 1]
            next_b = [self_child, self_child + 1, self_child + 1, b_node, b_node]
            stack.append((np.concatenate(next_a), np.concatenate(next_b)))
    return root


def _find_spanning_links(
    leaves: DataFrame, n_leaves: int, max_distance: int
) -> DataFrame:
    def join_subtrees(group: pa.Table) -> pa.Table:
        fixed_mask, keys = (
            group[name].to_numpy().view(np.uint64) for name in ("fixed", "fingerprint")
        )
        order = np.lexsort((keys, keys & fixed_mask, fixed_mask))
        fixed_mask, keys = fixed_mask[order], keys[order]
        tree_ids = np.concatenate(
            [
                [0],
                np.cumsum(
                    (np.diff(fixed_mask) != 0) | (np.diff(keys & fixed_mask) != 0)
                ),
            ]
        )
        root_keys = keys[_self_join(tree_ids, keys, max_distance)]
        is_linked = root_keys != keys
        return pa.table(
            {
                "a": keys[is_linked].view(np.int64),
                "b": root_keys[is_linked].view(np.int64),
            }
        )

    task_id = pmod(
        xxhash64(*_SUBTREE_KEY),
        compute_num_groups(leaves.sparkSession, n_leaves, _LEAVES_PER_TASK),
    )
    task_groups = leaves.select(task_id.alias("task"), "fixed", "fingerprint").groupBy(
        "task"
    )
    return task_groups.applyInArrow(join_subtrees, "a long, b long")


def _split_into_subtrees(members: DataFrame, n_blocks: int) -> DataFrame:
    """Assign each ``fingerprint`` to one subtree per block of its ``varying`` bits, adding that block to ``fixed``."""

    def explode_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            varying_mask = batch["varying"].to_numpy().view(np.uint64)
            fixed_masks = [~varying_mask for _ in range(n_blocks)]
            remaining = varying_mask.copy()
            for i in range(64):
                lowest_bit = remaining & -remaining
                fixed_masks[i % n_blocks] |= lowest_bit
                remaining ^= lowest_bit
            for mask in fixed_masks:
                yield pa.record_batch(
                    {"fixed": mask.view(np.int64), "fingerprint": batch["fingerprint"]}
                )

    exploded = members.select("varying", "fingerprint").mapInArrow(
        explode_blocks, "fixed long, fingerprint long"
    )
    return exploded.withColumn("prefix", col("fixed").bitwiseAND(col("fingerprint")))


def find_hamming_links(
    fingerprints: DataFrame, max_distance: int, max_subtree: int = 16_384
) -> DataFrame:
    """Return edges (``a``, ``b``) between distinct ``fingerprint`` values that span each near-duplicate cluster.

    The edges give the same connected components as all pairs within ``max_distance``. No task joins a subtree of
    more than ``max_subtree`` fingerprints, and each subtree emits fewer edges than it has members, so a dense
    cluster never expands into all of its pairs. The result depends on materialized intermediate tables.
    """
    if not 0 <= max_distance < max_subtree.bit_length():
        raise ValueError(
            f"max_distance must be from 0 to the binary logarithm of max_subtree, not {max_distance}"
        )
    members = fingerprints.select("fingerprint", lit(-1).cast("long").alias("varying"))
    leaves = _split_into_subtrees(members, max_distance + 1)
    levels = []
    n_leaves = 0
    while True:
        leaves, metrics = materialize_with_metrics(
            leaves, "leaves", n_leaves=count("*")
        )
        n_leaves += metrics["n_leaves"]
        varying_mask = bit_or("fingerprint").bitwiseXOR(bit_and("fingerprint"))
        subtree_stats = leaves.groupBy(*_SUBTREE_KEY).agg(
            count("*").alias("size"), varying_mask.alias("varying")
        )
        oversized = materialize(
            subtree_stats.filter(col("size") > max_subtree), "crowded"
        )
        if oversized.isEmpty():
            all_leaves = reduce(
                lambda acc, df: acc.unionByName(df).distinct(), levels, leaves
            )
            return _find_spanning_links(all_leaves, n_leaves, max_distance)
        levels.append(leaves.join(oversized, _SUBTREE_KEY, "left_anti"))
        leaves = _split_into_subtrees(
            leaves.join(oversized, _SUBTREE_KEY), max_distance + 1
        ).distinct()
