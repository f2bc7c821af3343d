"""Boosted-tree model stored as a table of nodes, with vectorized scoring.

Thousands of nested conditions would exceed the JVM's compilation limits, so rows are scored in
Arrow batches using lookup tables (based on Lucchese et al., "QuickScorer", 2015). Each feature's
table maps a value to a bitmask of reachable leaves, one bit per leaf. The bitwise AND of the masks
across all features identifies the row's exit leaf.
"""

import math
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass
from functools import cached_property
from typing import NamedTuple

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, exp, pandas_udf

from tillwatch.functions.labels import is_fraud_score
from tillwatch.learning.features import Feature, feature_values
from tillwatch.schemas import DOUBLE

_WORD_BITS = 64

# Lookup table size is quadratic in the number of words, so cap the words per table.
_WORDS_PER_LOOKUP = 50

# Small enough for the bitmasks to fit in the CPU cache, unlike a full Arrow batch.
_SCORING_BATCH_SIZE = 500


class Node(NamedTuple):
    """A leaf or split node. Values below ``split_value`` go left. Node 0 is the root."""

    tree_no: int
    node_no: int
    feature_name: str | None = None
    split_value: float | None = None
    left_node: int | None = None
    right_node: int | None = None
    missing_node: int | None = None
    leaf_value: float | None = None


@dataclass(frozen=True)
class TreeModel:
    """A tree ensemble whose predicted probability is the sigmoid of the summed leaf values.

    Scoring tolerates incomplete trees: a path to a nonexistent node contributes zero, a split with
    no threshold sends rows right, and a feature not listed in the model is treated as missing.
    """

    features: Sequence[Feature]
    nodes: Sequence[Node]

    @cached_property
    def probability(self) -> Column:
        """Fraud probability expression. Requires ``type`` and the monetary columns."""
        lookups = _build_lookups(self)

        def sum_leaf_values(*columns: pd.Series) -> pd.Series:
            values = [column.to_numpy(dtype=float) for column in columns]
            return pd.Series(
                sum(lookup.total(values) for lookup in lookups), columns[0].index
            )

        # Marked nondeterministic only to stop a filter on the score from evaluating the UDF twice.
        margin_udf = pandas_udf(sum_leaf_values, DOUBLE).asNondeterministic()
        return 1 / (1 + exp(-margin_udf(*feature_values(self.features))))

    def score(self, df: DataFrame) -> DataFrame:
        """Add ``predict_proba`` and the predicted label ``prediction``."""
        scored_df = df.withColumn("predict_proba", self.probability)
        return scored_df.withColumn("prediction", is_fraud_score(col("predict_proba")))


class _Leaf(NamedTuple):
    """A leaf value and its per-feature path conditions: ``low <= value < high`` or missing."""

    value: float
    low: list[float]
    high: list[float]
    takes_missing: list[bool]


class _Lookup:
    """Bitmask lookup tables for a set of *words*: groups of up to 64 leaves from the same tree."""

    def __init__(self, words: Sequence[Sequence[_Leaf]]) -> None:
        positions = [
            (i, bit_idx) for i, word in enumerate(words) for bit_idx in range(len(word))
        ]
        word_idx, bit_idx = np.array(positions).T
        leaf_values, low, high, takes_missing = map(
            np.array, zip(*(leaf for word in words for leaf in word), strict=True)
        )
        # The extra column holds the zero that a word contributes when no leaf in it is reached.
        self.values = np.zeros((len(words), _WORD_BITS + 1))
        self.values[word_idx, bit_idx] = leaf_values
        self.borders, self.masks = [], []
        for lows, highs, missing in zip(low.T, high.T, takes_missing.T, strict=True):
            bin_starts = np.unique([-math.inf, *lows, *highs, math.inf])[:-1, None]
            reachable = np.zeros((len(bin_starts) + 1, len(words), _WORD_BITS), bool)
            reachable[:-1, word_idx, bit_idx] = (lows <= bin_starts) & (
                bin_starts < highs
            )
            reachable[-1, word_idx, bit_idx] = missing
            # NaN sorts last, so missing values map to the last row of the masks.
            self.borders.append(np.append(bin_starts[1:], math.nan))
            self.masks.append(
                np.packbits(reachable, axis=2, bitorder="little").view("<u8")[..., 0]
            )

    def total(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        """Return the sum of the exit leaf values for each row."""
        totals = np.empty(len(columns[0]))
        for start in range(0, len(totals), _SCORING_BATCH_SIZE):
            batch = slice(start, start + _SCORING_BATCH_SIZE)
            totals[batch] = self._total_of_run([column[batch] for column in columns])
        return totals

    def _total_of_run(self, columns: Sequence[np.ndarray]) -> np.ndarray:
        reachable = np.full(
            (len(columns[0]), len(self.values)), np.iinfo(np.uint64).max, np.uint64
        )
        for column, bin_edges, masks in zip(
            columns, self.borders, self.masks, strict=True
        ):
            reachable &= masks.take(bin_edges.searchsorted(column, "right"), axis=0)
        bit = np.bitwise_count(reachable - np.uint64(1))
        return self.values.take(
            bit + np.arange(0, self.values.size, _WORD_BITS + 1)
        ).sum(axis=1)


def _build_lookups(model: TreeModel) -> list[_Lookup]:
    trees: dict[int, dict[int, Node]] = {}
    for node in model.nodes:
        trees.setdefault(node.tree_no, {})[node.node_no] = node
    feature_names = [feature.name for feature in model.features]
    words = [
        word
        for _, tree in sorted(trees.items())
        for word in _chunk(list(_leaves(tree, feature_names)), _WORD_BITS)
    ]
    return [_Lookup(chunk) for chunk in _chunk(words, _WORDS_PER_LOOKUP)]


def _chunk(items: list, size: int) -> list[list]:
    return [items[start : start + size] for start in range(0, len(items), size)]


def _leaves(tree: Mapping[int, Node], feature_names: Sequence[str]) -> Iterator[_Leaf]:
    num_features = len(feature_names)
    stack = [
        (
            0,
            0,
            [-math.inf] * num_features,
            [math.inf] * num_features,
            [True] * num_features,
        )
    ]
    while stack:
        node_no, depth, *region = stack.pop()
        node = tree.get(node_no)
        if node is None:
            continue
        if depth > len(tree):
            raise ValueError(f"tree {node.tree_no} has a cycle")
        if node.leaf_value is not None:
            yield _Leaf(node.leaf_value, *region)
        elif node.feature_name not in feature_names:
            stack.append((node.missing_node, depth + 1, *region))
        else:
            feature_idx = feature_names.index(node.feature_name)
            threshold = -math.inf if node.split_value is None else node.split_value
            for child in {node.left_node, node.right_node, node.missing_node}:
                low, high, takes_missing = map(list, region)
                if child != node.left_node:
                    low[feature_idx] = max(low[feature_idx], threshold)
                if child != node.right_node:
                    high[feature_idx] = min(high[feature_idx], threshold)
                takes_missing[feature_idx] &= child == node.missing_node
                stack.append((child, depth + 1, low, high, takes_missing))
