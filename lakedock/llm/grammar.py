"""Re-Pair grammar compression (Larsson and Moffat, 2000), in which each nonterminal expands to two symbols."""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa

_ODD_MULTIPLIER = 0x9E3779B1

# Without a cap, growing prefixes of one passage, as in a log of streamed text, would take one round per word.
_MAX_ROUNDS = 64


class Grammar(NamedTuple):
    """The internal nodes of the texts' derivation trees, sorted by ``symbol``.

    A node spans the words in ``[start, end)``, and its right child starts at ``boundary``.
    """

    symbol: np.ndarray
    start: np.ndarray
    boundary: np.ndarray
    end: np.ndarray

    def select(self, nodes: np.ndarray) -> Grammar:
        return Grammar(*(values[nodes] for values in self))


def factorize_pairs(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """Encode pairs as dense zero-based ids, with one id per distinct pair."""
    return (
        pa.array(left.astype(np.int64) << 32 | right)
        .dictionary_encode()
        .indices.to_numpy()
    )


def _position_in_run(continues_run: np.ndarray) -> np.ndarray:
    """Return each element's index within its run. ``continues_run[i]`` puts ``i`` and ``i + 1`` in the same run."""
    indices = np.arange(len(continues_run) + 1)
    return indices - np.maximum.accumulate(
        np.where(np.append(False, continues_run), 0, indices)
    )


class _SymbolSequence:
    """The partially compressed texts. ``may_repeat`` marks symbols that start a pair that may occur more than once."""

    def __init__(self, words: np.ndarray, first: np.ndarray) -> None:
        self.symbols = words.astype(np.int32)
        self.starts = np.arange(len(words) + 1, dtype=np.int32)
        self.has_next = np.ones(len(words), bool)
        self.has_next[first[first > 0] - 1] = False
        self.may_repeat = self.has_next.copy()
        self.n_symbols = int(words.max(initial=-1)) + 1
        self.nodes = [Grammar(*np.empty((4, 0), np.int32))]

    def most_frequent_pairs(self) -> tuple[np.ndarray, np.ndarray]:
        """Return the positions and rule ids of the pairs that Re-Pair would replace before any overlapping pair."""
        positions = np.flatnonzero(self.may_repeat)
        if not len(positions):
            return positions, positions
        pair_ids = factorize_pairs(self.symbols[positions], self.symbols[positions + 1])
        is_non_overlapping = (
            _position_in_run((np.diff(positions) == 1) & (np.diff(pair_ids) == 0)) % 2
            == 0
        )
        counts = np.bincount(pair_ids[is_non_overlapping])
        self.may_repeat[positions] = counts[pair_ids] > 1

        # Break ties by hash so that a long repeated passage is compressed throughout each round, not from one end.
        tiebreaker = np.arange(len(counts)) * _ODD_MULTIPLIER % 2**32
        rank = np.zeros(len(self.symbols), np.int64)
        rank[positions] = pair_rank = (
            np.where(counts > 1, counts << 32 | tiebreaker, 0)[pair_ids]
            * is_non_overlapping
        )
        is_selected = (pair_rank > rank[positions - 1]) & (
            pair_rank > rank[positions + 1]
        )
        is_rule = np.bincount(pair_ids[is_selected], minlength=len(counts)) > 1
        is_selected &= is_rule[pair_ids]
        return positions[is_selected], (np.cumsum(is_rule) - 1)[pair_ids[is_selected]]

    def replace(self, at: np.ndarray, rule: np.ndarray) -> None:
        """Replace the pairs starting at positions ``at`` with new nonterminals. The pairs must not overlap."""
        self.symbols[at] = self.n_symbols + rule
        self.n_symbols += int(rule.max()) + 1
        self.nodes.append(
            Grammar(
                self.symbols[at],
                self.starts[at],
                self.starts[at + 1],
                self.starts[at + 2],
            )
        )
        self.may_repeat[at - 1] = self.has_next[at - 1]
        self.may_repeat[at] = self.has_next[at] = self.has_next[at + 1]
        keep = np.ones(len(self.starts), bool)
        keep[at + 1] = False
        self.starts, keep = self.starts[keep], keep[:-1]
        self.symbols, self.has_next, self.may_repeat = (
            self.symbols[keep],
            self.has_next[keep],
            self.may_repeat[keep],
        )


def build_re_pair_grammar(words: np.ndarray, first: np.ndarray) -> Grammar:
    """Build one grammar for the texts starting at offsets ``first`` in the word ids ``words``.

    The most frequent adjacent pair is replaced until no pair repeats, and no symbol spans two texts. Each round
    replaces all pairs that are more frequent than the pairs they overlap, so a few dozen vectorized rounds suffice
    for most texts. After at most ``_MAX_ROUNDS``, the remaining symbols of each text are merged pairwise, level by
    level. This gives a shallow binary tree that derives the whole text, even if compression stopped early.
    """
    sequence = _SymbolSequence(words, first)
    for _ in range(_MAX_ROUNDS):
        positions, rule_ids = sequence.most_frequent_pairs()
        if not len(positions):
            break
        sequence.replace(positions, rule_ids)
    while sequence.has_next.any():
        positions = np.flatnonzero(
            sequence.has_next & (_position_in_run(sequence.has_next[:-1]) % 2 == 0)
        )
        sequence.replace(positions, np.arange(len(positions)))
    nodes = Grammar(*map(np.concatenate, zip(*sequence.nodes)))
    return nodes.select(np.argsort(nodes.symbol, kind="stable"))
