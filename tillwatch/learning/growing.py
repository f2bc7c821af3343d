"""One step of regularized gradient boosting on binned rows (Chen and Guestrin, 2016).

Trees are stored in heap order: the children of node n are 2n + 1 and 2n + 2. *Sums* are arrays with
one column per node and three rows: training row count, gradient sum and Hessian sum.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np

from tillwatch.functions.draws import DEFAULT_SEED, scrambled

# Random draws are hashed in chunks that fit in the CPU cache.
_DRAWS_AT_ONCE = 16_000
# Larger sets of identical rows are split into several groups, so that each count fits in a byte.
_ROWS_PER_GROUP = 255


@dataclass(frozen=True)
class BoostSettings:
    """Hyperparameters and execution settings for gradient boosting.

    Attributes:
        row_sample: Fraction of rows sampled for each tree.
        column_sample: Fraction of features sampled for each tree; the count is rounded down.
        l2_weight: L2 term added to a leaf's Hessian sum, which shrinks the values of small leaves.
        min_leaf_weight: Minimum Hessian sum required in a candidate leaf.
        min_split_gain: Minimum increase in gradient ** 2 / (Hessian + L2) required for a split.
        bins: Number of quantile bins per feature.
        split_rows: Maximum number of rows, half from each class, used to compute bin edges.
        overlap: Maximum combined learning rate of the trees being grown concurrently.
        local_rows: Training sets of at most this many rows are aggregated on the driver. This
            avoids hundreds of Spark jobs for a small fit and produces the same trees.
        fits_at_once: Number of backlog retrains that may share the cluster. Above 1, each uses
            fewer, larger tasks, which also produces the same trees.
    """

    trees: int = 400
    max_depth: int = 6
    learning_rate: float = 0.05
    row_sample: float = 0.8
    column_sample: float = 0.8
    seed: int = DEFAULT_SEED
    l2_weight: float = 1.0
    min_leaf_weight: float = 1.0
    min_split_gain: float = 1e-6
    bins: int = 64
    split_rows: int = 250_000
    overlap: float = 0.35
    local_rows: int = 0
    fits_at_once: int = 1

    def __post_init__(self) -> None:
        if not (
            0 <= self.max_depth <= 14 and 5 <= self.bins <= 255 and self.l2_weight > 0
        ):
            raise ValueError(
                "need a depth of at most 14, 5 to 255 bins and a positive L2 weight"
            )

    @property
    def trees_at_once(self) -> int:
        """Maximum trees grown concurrently. Small boosting steps barely affect the best splits."""
        return max(int(self.overlap / self.learning_rate + 1e-9), 1)


class Groups(NamedTuple):
    """Rows grouped by identical bins and label. All rows in a group reach the same leaf.

    Attributes:
        columns: Bin indices with shape (features, groups).
        starts: Start offset of each group in ``draws``.
        draws: Random bits for each row, which determine whether a tree samples it.
    """

    columns: np.ndarray
    labels: np.ndarray
    starts: np.ndarray
    draws: np.ndarray

    def drawn_counts(self, tree_no: int, fraction: float) -> np.ndarray:
        """Count the rows a tree samples from each group. Partitioning does not affect sampling."""
        is_sampled = np.empty(len(self.draws), bool)
        threshold = math.ceil(fraction * 2**53) << 11
        for start in range(0, len(is_sampled), _DRAWS_AT_ONCE):
            chunk = slice(start, start + _DRAWS_AT_ONCE)
            is_sampled[chunk] = (
                scrambled(self.draws[chunk] + np.uint64(tree_no)) < threshold
            )
        return np.add.reduceat(is_sampled.view(np.uint8), self.starts, dtype=np.uint8)


class Block(NamedTuple):
    """The training state that each pass reads for a set of :class:`Groups`. Has no per-row data.

    Attributes:
        margins: Raw prediction for each group from the trees applied so far.
        drawn: Sampled row counts per group for upcoming trees, keyed by tree number.
    """

    columns: np.ndarray
    labels: np.ndarray
    margins: np.ndarray
    drawn: dict[int, np.ndarray]


def build_group_keys(
    values: np.ndarray, labels: np.ndarray, bin_edges: Sequence[np.ndarray], bins: int
) -> np.ndarray:
    """Encode each row as one bin byte per feature plus a label byte. NaN maps to bin ``bins``."""
    keys = np.empty((len(labels), len(bin_edges) + 1), np.uint8)
    for i, (column, edges) in enumerate(zip(values, bin_edges, strict=True)):
        keys[:, i] = np.where(
            np.isnan(column), bins, edges.searchsorted(column, "right")
        )
    keys[:, -1] = labels
    return keys


def group_rows(keys: np.ndarray, draws: np.ndarray) -> Groups:
    """Group rows by key. Requires at least one row."""
    order = np.lexsort(keys.T)
    keys = keys[order]
    is_first = np.append(True, (keys[1:] != keys[:-1]).any(1))
    indices = np.arange(len(keys))
    rank_within_key = indices - np.maximum.accumulate(indices * is_first)
    starts = np.flatnonzero(rank_within_key % _ROWS_PER_GROUP == 0)
    columns = np.ascontiguousarray(keys[starts, :-1].T)
    labels = keys[starts, -1].astype(bool)
    return Groups(columns, labels, starts, draws[order].view(np.uint64))


def first_block(groups: Groups) -> Block:
    """Create the initial block, with zero margins and no sample counts."""
    return Block(groups.columns, groups.labels, np.zeros(len(groups.labels)), {})


def with_row_samples(
    block: Block, groups: Groups, tree_nos: range, fraction: float
) -> Block:
    """Add sample counts for ``tree_nos``, reusing cached counts and dropping earlier trees."""
    cached = {no: counts for no, counts in block.drawn.items() if no >= tree_nos.start}
    computed = {
        no: groups.drawn_counts(no, fraction) for no in tree_nos if no not in cached
    }
    return block._replace(drawn=cached | computed)


@dataclass(frozen=True)
class Tree:
    """A decision tree. Splits send ``feature`` bins <= ``cut`` left; leaves add their ``value``."""

    is_split: np.ndarray
    feature: np.ndarray
    cut: np.ndarray
    missing_left: np.ndarray
    value: np.ndarray
    missing_bin: int

    def leaves(self, columns: np.ndarray) -> np.ndarray:
        """Return the leaf index of each row, given bin indices with shape (features, rows).

        Comparing entire byte columns is several times faster than looking up each row's bin.
        """
        nodes = np.zeros(columns.shape[1], np.min_scalar_type(len(self.cut)))
        for node in np.flatnonzero(self.is_split).tolist():
            column = columns[self.feature[node]]
            goes_left = column <= int(self.cut[node])
            if self.missing_left[node]:
                goes_left |= column == self.missing_bin
            child_offset = nodes.dtype.type(node + 2) - goes_left.view(np.uint8)
            nodes += (nodes == node).view(np.uint8) * child_offset
        return nodes.astype(np.intp)


def update_margins(block: Block, trees: Sequence[Tree]) -> Block:
    """Return the block with the predictions of ``trees`` added to its margins."""
    leaf_values = (tree.value.take(tree.leaves(block.columns)) for tree in trees)
    return block._replace(margins=sum(leaf_values, block.margins))


class TreeGrower:
    """Grows a tree by one level per pass, choosing splits from each feature's bin ``edges``."""

    def __init__(
        self, tree_no: int, edges: dict[int, np.ndarray], settings: BoostSettings
    ) -> None:
        max_nodes = 2 ** (settings.max_depth + 1) - 1
        node_arrays = (
            np.zeros(max_nodes, dtype) for dtype in (bool, np.intp, int, bool, float)
        )
        self.tree_no = tree_no
        self.tree = Tree(*node_arrays, missing_bin=settings.bins)
        self._settings = settings
        self._features = np.array(list(edges))
        self._border_counts = np.array([[len(e)] for e in edges.values()])
        self._zero_bin = np.array(
            [e.searchsorted(0.0, "right") for e in edges.values()]
        )
        self._level = np.zeros(min(settings.max_depth, 1), np.intp)

    @property
    def is_grown(self) -> bool:
        """Whether all splits have been chosen, leaving only the leaf values to compute."""
        return not len(self._level)

    @property
    def shape(self) -> tuple[int, ...]:
        """The shape of the sums required from the next pass.

        A fully grown tree needs per-node sums. Otherwise it needs histograms indexed by statistic
        (gradient or Hessian), node in the deepest level, sampled feature and bin.
        """
        if self.is_grown:
            return 3, len(self.tree.cut)
        return 2, len(self._level), len(self._features), self._settings.bins + 1

    def sums(self, block: Block, grad_hess: np.ndarray) -> np.ndarray:
        """Compute a block's partial sums from each group's per-row gradient and Hessian.

        Both are packed into one complex number, so a single histogram lookup updates them together.
        """
        columns = block.columns
        sample_counts = block.drawn[self.tree_no]
        leaves = self.tree.leaves(columns)
        weighted = grad_hess * sample_counts
        if self.is_grown:
            weights = (sample_counts, weighted.real, weighted.imag)
            return np.array(
                [np.bincount(leaves, weight, self.shape[1]) for weight in weights]
            )
        _, n_nodes, n_features, n_bins = self.shape
        # Rows in leaves above the deepest level go to a dummy node, which is then discarded.
        node_offsets = np.full(len(self.tree.cut), n_nodes * n_bins)
        node_offsets[self._level] = n_bins * np.arange(n_nodes)
        offsets = node_offsets.take(leaves)
        hist = np.zeros((n_features, (n_nodes + 1) * n_bins), complex)
        for feature_hist, feature_id in zip(hist, self._features, strict=True):
            np.add.at(
                feature_hist, np.add(offsets, columns[feature_id], out=leaves), weighted
            )
        by_node = hist.reshape(n_features, n_nodes + 1, n_bins).swapaxes(0, 1)[:n_nodes]
        return np.array([by_node.real, by_node.imag])

    def split(self, histograms: np.ndarray) -> None:
        """Apply the best split to each node in the deepest level, if its gain exceeds the minimum.

        If a split saw no missing values in training, they default to the same branch as 0.
        """
        settings, tree = self._settings, self.tree
        # Add a histogram axis for the direction that missing values take.
        cumulative = histograms[..., :-1].cumsum(-1)
        missing = histograms[..., -1:]
        left = np.stack([cumulative, cumulative + missing], -1)
        right = histograms.sum(-1)[..., None, None] - left
        has_edge = np.arange(settings.bins) < self._border_counts
        meets_min_weight = np.minimum(left[1], right[1]) >= settings.min_leaf_weight
        gains = _split_gain(left, right, settings) * (
            has_edge[..., None] & meets_min_weight
        )
        # Treat gains that differ only by summation order as ties, resolved by the first split.
        gains = gains.astype(np.float32).reshape(len(self._level), -1)
        selected = np.flatnonzero(gains.max(1) > settings.min_split_gain)
        feature_idx, cut, side = np.unravel_index(
            gains[selected].argmax(1), left.shape[2:]
        )
        nodes = self._level[selected]
        has_missing = missing[1, selected, feature_idx, 0] > 0
        tree.is_split[nodes], tree.feature[nodes] = True, self._features[feature_idx]
        tree.cut[nodes] = cut
        tree.missing_left[nodes] = np.where(
            has_missing, side, self._zero_bin[feature_idx] <= cut
        )
        children = (2 * nodes[:, None] + [1, 2]).ravel()
        self._level = children[2 * children + 2 < len(tree.cut)]


def compute_block_sums(growers: Sequence[TreeGrower], block: Block) -> np.ndarray:
    """Compute a block's partial sums for all growers, concatenated into one flat array."""
    probability = 0.5 + 0.5 * np.tanh(block.margins / 2)
    grad_hess = probability - block.labels + 1j * (probability * (1 - probability))
    return np.concatenate([grower.sums(block, grad_hess).ravel() for grower in growers])


def finalize_tree(
    tree: Tree, leaf_sums: np.ndarray, settings: BoostSettings
) -> tuple[Tree, np.ndarray]:
    """Prune low-gain splits and set leaf values from final sums. Return the tree and node sums."""
    sums = leaf_sums.astype(float)
    is_split = tree.is_split.copy()
    splits = np.flatnonzero(is_split)
    for node in splits[::-1]:
        sums[:, node] = sums[:, 2 * node + 1] + sums[:, 2 * node + 2]
    gains = _split_gain(sums[1:, 2 * splits + 1], sums[1:, 2 * splits + 2], settings)
    for node, gain in zip(splits, gains, strict=True):
        is_split[node] = gain > settings.min_split_gain and (
            node == 0 or is_split[(node - 1) // 2]
        )
    value = -settings.learning_rate * sums[1] / (sums[2] + settings.l2_weight)
    return replace(tree, is_split=is_split, value=value), sums


def _split_gain(
    left: np.ndarray, right: np.ndarray, settings: BoostSettings
) -> np.ndarray:
    def score_leaf(gradient: np.ndarray, hessian: np.ndarray) -> np.ndarray:
        return gradient * gradient / (hessian + settings.l2_weight)

    return score_leaf(*left) + score_leaf(*right) - score_leaf(*(left + right))
