"""Gradient-boosted trees with logistic loss: each tree fits the residuals of all earlier trees.

MLlib's booster supports neither L2 regularization nor missing values. Here the executors aggregate
gradients over all rows by node, feature and bin, and only those totals are collected. A bounded
sample of each class is used only to compute bin edges and detect hot keys.

Growing level by level would take seven passes over the rows for a tree of depth six. Instead, each
pass adds a level to several trees, which amortizes to one pass per tree. As a result, a tree's
splits are chosen without the last few preceding trees; its leaf values are computed once those
trees have finished.

Rows with identical bins and label are colocated and traverse the trees as one group. Only
subsampling is still evaluated per row, once per tree and before that tree's passes.
"""

import gc
import math
from collections.abc import Iterator, Sequence
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import RDD, StorageLevel
from pyspark.sql import DataFrame, Row
from pyspark.sql.functions import col, count_if, when, xxhash64
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

from tillwatch.functions.draws import random_bits
from tillwatch.learning import growing
from tillwatch.learning.growing import Block, BoostSettings, Groups, TreeGrower, Tree
from tillwatch.learning.trees import Node
from tillwatch.session import materialize, task_count

DEFAULT_SETTINGS = BoostSettings()

_MIN_ROWS_PER_TASK = 20_000
# Concurrent fits leave no idle cores, so tasks must be large enough to justify their startup cost.
_MIN_ROWS_PER_SHARED_TASK = 800_000
_MAX_ROWS_PER_TASK = 4_000_000
_ROWS_PER_BLOCK = 500_000
_TREES_PER_CHECKPOINT = 20
# A key is hot above this fraction of a task's rows, provided it is sampled often enough to tell.
_FREQUENT_SHARE = 0.05
_MIN_SIGHTINGS = 10
# Fan-in of the tree aggregation, which runs until at most this many partial totals remain.
_FAN_IN = 16
# A task creates far fewer Python objects than this, while its imported libraries create far more.
_MANY_OBJECTS = 20_000
_KEYS = StructType().add("key", BinaryType()).add("draw", LongType())
_BLOCKS = StructType([StructField(name, BinaryType()) for name in Groups._fields])
_BLOCK_TYPES = (np.uint8, bool, np.intp, np.uint64)
_TOTALS = StructType().add("totals", BinaryType())


class FittedNode(NamedTuple):
    """A tree node with the count, gradient sum and Hessian sum of the sampled rows reaching it."""

    node: Node
    row_count: int
    gradient_sum: float
    hessian_sum: float


def fit_trees(
    train_df: DataFrame,
    features: Sequence[str],
    settings: BoostSettings = DEFAULT_SETTINGS,
) -> list[FittedNode]:
    """Fit trees to rows with a unique ``id``, a boolean ``label`` and numeric or null features.

    Sampling depends only on the ids and the seed. Empty input produces no trees.
    """
    feature_cols = (
        col(name).cast("double").alias(f"x{i}") for i, name in enumerate(features)
    )
    draw = random_bits(col("id"), settings.seed, "boosting").alias("draw")
    rows = materialize(train_df.select("label", draw, *feature_cols))
    class_counts = np.array(
        rows.agg(count_if(~col("label")), count_if("label")).first()
    )
    if not class_counts.any():
        return []

    sample = _sample_classes(rows, class_counts, settings.split_rows // 2)
    bin_edges = _compute_bin_edges(sample, settings.bins)
    if class_counts.sum() <= settings.local_rows:
        groups = growing.group_rows(
            *_bin_rows(rows.toArrow(), bin_edges, settings.bins)
        )
        binned = _LocalRows(groups, settings)
    else:
        binned = _DistributedRows(
            rows, int(class_counts.sum()), sample, bin_edges, settings
        )
    try:
        return [
            node
            for tree_no, (tree, sums) in enumerate(_boost(binned, bin_edges, settings))
            for node in _iter_fitted_nodes(tree_no, tree, sums, features, bin_edges)
        ]
    finally:
        binned.release()


class _DistributedRows:
    """Training rows stored as cached blocks of groups, checkpointed to survive executor loss.

    Margins are updated only at checkpoints; in between, each pass replays the newer trees.
    Individual rows are read only at checkpoints, to compute per-group sample counts for the next
    trees. An RDD is used because there are hundreds of passes, and planning a query takes longer
    than running a small pass.
    """

    def __init__(
        self,
        rows: DataFrame,
        row_count: int,
        sample: pa.Table,
        borders: list[np.ndarray],
        settings: BoostSettings,
    ) -> None:
        # Task overhead recurs on every pass, so use only as many tasks as the cores or data need.
        min_rows = (
            _MIN_ROWS_PER_SHARED_TASK
            if settings.fits_at_once > 1
            else _MIN_ROWS_PER_TASK
        )
        self._tasks = task_count(
            rows.sparkSession, row_count, min_rows, _MAX_ROWS_PER_TASK
        )
        # Hash partitioning colocates each group, and salting hot keys with the draw avoids skew.
        # Range partitioning would do both, but Spark would bin all rows again to find the bounds.
        hot_keys = _find_hot_keys(
            _bin_rows(sample, borders, settings.bins)[0], self._tasks
        )
        salt = when(col("key").isin(hot_keys), col("draw"))
        packed = (
            rows.mapInArrow(partial(_keyed, borders, settings.bins), _KEYS)
            .repartition(self._tasks, "key", salt)
            .sortWithinPartitions(xxhash64("key"))
            .mapInArrow(_build_blocks, _BLOCKS)
        )
        self._groups = _checkpoint_blocks(packed.rdd.map(_deserialize_groups))
        self._blocks = self._groups.map(growing.first_block)
        self._settings, self._finished = settings, 0
        self._newer: list[Tree] = []
        self._rewrite()

    def sums(self, growths: Sequence[TreeGrower]) -> np.ndarray:
        """Aggregate ``compute_block_sums`` over all blocks."""
        sum_rows = partial(_sum_rows, growths, self._newer)
        totals = self._blocks.mapPartitions(sum_rows)
        num_tasks = self._tasks
        while num_tasks > _FAN_IN:
            num_tasks = math.ceil(num_tasks / _FAN_IN)
            totals = totals.repartition(num_tasks).mapPartitions(_sum_arrays)
        return sum(totals.collect())

    def add_to_margins(self, tree: Tree) -> None:
        """Include a finished tree in the margins of subsequent passes."""
        self._newer = [*self._newer, tree]
        if len(self._newer) == _TREES_PER_CHECKPOINT:
            self._rewrite()

    def release(self) -> None:
        """Unpersist the cached RDDs to free executor memory."""
        self._blocks.unpersist()
        self._groups.unpersist()

    def _rewrite(self) -> None:
        """Checkpoint margins and sample counts for trees that may start by the next checkpoint."""
        settings = self._settings
        self._finished += len(self._newer)
        lookahead = _TREES_PER_CHECKPOINT + min(
            settings.trees_at_once - 1, settings.max_depth
        )
        tree_nos = range(
            self._finished, min(self._finished + lookahead, settings.trees)
        )
        update_block = partial(
            _update_block, self._newer, tree_nos, settings.row_sample
        )
        checkpointed = _checkpoint_blocks(
            self._blocks.zip(self._groups).map(update_block)
        )
        self._blocks.unpersist()
        self._blocks, self._newer = checkpointed, []


class _LocalRows:
    """In-process equivalent of :class:`_DistributedRows` for small inputs. Runs no Spark jobs."""

    def __init__(self, groups: Groups, settings: BoostSettings) -> None:
        self._groups = groups
        self._share = settings.row_sample
        self._block = growing.first_block(groups)

    def sums(self, growths: Sequence[TreeGrower]) -> np.ndarray:
        tree_nos = range(growths[0].tree_no, growths[-1].tree_no + 1)
        self._block = growing.with_row_samples(
            self._block, self._groups, tree_nos, self._share
        )
        return growing.compute_block_sums(growths, self._block)

    def add_to_margins(self, tree: Tree) -> None:
        self._block = growing.update_margins(self._block, [tree])

    def release(self) -> None:
        """Do nothing, as no RDDs are cached."""


def _boost(
    rows: _DistributedRows | _LocalRows,
    borders: list[np.ndarray],
    settings: BoostSettings,
) -> Iterator[tuple[Tree, np.ndarray]]:
    """Run the boosting loop, yielding each finished tree in order with its per-node sums."""
    rng = np.random.default_rng(settings.seed)
    num_started = 0
    features_per_tree = max(int(settings.column_sample * len(borders) + 1e-9), 1)
    active: list[TreeGrower] = []
    while active or num_started < settings.trees:
        if num_started < settings.trees and len(active) < settings.trees_at_once:
            feature_ids = sorted(rng.permutation(len(borders))[:features_per_tree])
            active.append(
                TreeGrower(num_started, {i: borders[i] for i in feature_ids}, settings)
            )
            num_started += 1
        ready = [
            grower for grower in active if grower is active[0] or not grower.is_grown
        ]
        offsets = np.cumsum([math.prod(grower.shape) for grower in ready])
        for grower, flat in zip(
            ready, np.split(rows.sums(ready), offsets[:-1]), strict=True
        ):
            if grower.is_grown:
                tree, sums = growing.finalize_tree(
                    grower.tree, flat.reshape(grower.shape), settings
                )
                rows.add_to_margins(tree)
                active.remove(grower)
                yield tree, sums
            else:
                grower.split(flat.reshape(grower.shape))


def _find_hot_keys(sampled_keys: np.ndarray, num_tasks: int) -> list[bytes]:
    """Return the sampled group keys that are frequent enough within their class to skew a task."""
    hot_keys = []
    for label in (False, True):
        keys = sampled_keys[sampled_keys[:, -1] == label].view(
            f"V{sampled_keys.shape[1]}"
        )
        distinct, counts = np.unique(keys, return_counts=True)
        min_count = max(_FREQUENT_SHARE * len(keys) / num_tasks, _MIN_SIGHTINGS)
        hot_keys += distinct[counts >= min_count].tolist()
    return hot_keys


def _keyed(
    borders: list[np.ndarray], bins: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys, draws = _bin_rows(batch, borders, bins)
        buffers = [None, pa.py_buffer(keys)]
        key_array = pa.Array.from_buffers(pa.binary(keys.shape[1]), len(keys), buffers)
        yield pa.record_batch({"key": key_array.cast(pa.binary()), "draw": draws})


def _build_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    def build_block() -> pa.RecordBatch:
        key_matrix = np.frombuffer(b"".join(keys), np.uint8).reshape(
            sum(map(len, draws)), -1
        )
        return _serialize_groups(growing.group_rows(key_matrix, np.concatenate(draws)))

    keys, draws = [], []
    for batch in filter(len, batches):
        keys.append(_concat_keys(batch["key"]))
        draws.append(batch["draw"].to_numpy())
        if sum(map(len, draws)) >= _ROWS_PER_BLOCK:
            yield build_block()
            keys, draws = [], []
    if draws:
        yield build_block()


def _concat_keys(keys: pa.Array) -> bytes:
    list_array = pa.ListArray.from_arrays([0, len(keys)], keys)
    return pc.binary_join(list_array, pa.scalar(b"", keys.type))[0].as_py()


def _serialize_groups(groups: Groups) -> pa.RecordBatch:
    return pa.record_batch(
        {name: [array.tobytes()] for name, array in groups._asdict().items()}
    )


def _deserialize_groups(packed: Row) -> Groups:
    columns, labels, *rest = map(np.frombuffer, packed, _BLOCK_TYPES)
    return Groups(columns.reshape(-1, len(labels)), labels, *rest)


def _update_block(
    newer: Sequence[Tree], tree_nos: range, share: float, pair: tuple[Block, Groups]
) -> Block:
    block, groups = pair
    return growing.with_row_samples(
        growing.update_margins(block, newer), groups, tree_nos, share
    )


def _checkpoint_blocks(blocks: RDD) -> RDD:
    blocks.persist(StorageLevel.MEMORY_AND_DISK).checkpoint()
    blocks.count()
    return blocks


def _sum_rows(
    growths: Sequence[TreeGrower], newer: Sequence[Tree], blocks: Iterator[Block]
) -> Iterator[np.ndarray]:
    # Python workers run garbage collection after each task. Scanning all imported library objects
    # takes longer than a small pass, so freeze them once to exclude them from later collections.
    if len(gc.get_objects()) > _MANY_OBJECTS:
        gc.collect()
        gc.freeze()
    return _sum_arrays(
        growing.compute_block_sums(growths, growing.update_margins(block, newer))
        for block in blocks
    )


def _sum_arrays(parts: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    if (first := next(parts, None)) is not None:
        yield sum(parts, first.astype(float))


def _sample_classes(rows: DataFrame, class_counts: np.ndarray, limit: int) -> pa.Table:
    """Collect a stratified sample of the ``limit`` rows per class with the smallest draws."""
    samples = []
    for label, count in zip((False, True), class_counts.tolist(), strict=True):
        # Draws are uniform, so prefiltering with a loose cutoff avoids a full top-k in each task.
        cutoff = min(-(2**63) + 2**64 * (2 * limit + 100) // max(count, 1), 2**63 - 1)
        candidates_df = rows.filter((col("label") == label) & (col("draw") <= cutoff))
        samples.append(candidates_df.orderBy("draw").limit(limit).toArrow())
    return pa.concat_tables(samples)


def _feature_values(rows: pa.Table | pa.RecordBatch) -> np.ndarray:
    return np.array(
        [column.to_numpy(zero_copy_only=False) for column in rows.columns[2:]]
    )


def _bin_rows(
    rows: pa.Table | pa.RecordBatch, borders: list[np.ndarray], bins: int
) -> tuple[np.ndarray, np.ndarray]:
    """Bin the features and return each row's group key and random draw."""
    labels, draws = (
        rows[name].to_numpy(zero_copy_only=False) for name in ("label", "draw")
    )
    return growing.build_group_keys(_feature_values(rows), labels, borders, bins), draws


def _compute_bin_edges(sample: pa.Table, bins: int) -> list[np.ndarray]:
    """Compute bin edges per feature. Each class contributes half of them, however rare it is.

    Edges lie midway between values, and a frequent value, such as 0, gets its own bin.
    """
    labels = sample["label"].to_numpy(zero_copy_only=False)
    bin_edges = []
    probabilities = np.linspace(0, 1, (bins - 1) // 2 + 2)[1:-1]
    for column in _feature_values(sample):
        is_finite = np.isfinite(column)
        distinct, ranks = np.unique(column[is_finite], return_inverse=True)
        class_ranks = (ranks[labels[is_finite] == label] for label in (False, True))
        quantiles = [
            np.quantile(r, probabilities, method="lower") for r in class_ranks if len(r)
        ]
        cuts, counts = np.unique(np.array(quantiles, int), return_counts=True)
        idx = (
            np.union1d(cuts, cuts[counts > 1] - 1)
            if len(distinct) > bins
            else np.arange(bins)
        )
        idx = idx[(idx >= 0) & (idx < len(distinct) - 1)]
        bin_edges.append(distinct[idx] / 2 + distinct[idx + 1] / 2)
    return bin_edges


def _iter_fitted_nodes(
    tree_no: int,
    tree: Tree,
    sums: np.ndarray,
    features: Sequence[str],
    borders: list[np.ndarray],
) -> Iterator[FittedNode]:
    splits = np.flatnonzero(tree.is_split)
    for node_id in np.sort(
        np.concatenate([[0], 2 * splits + 1, 2 * splits + 2])
    ).tolist():
        if tree.is_split[node_id]:
            feature_id = tree.feature[node_id]
            left = 2 * node_id + 1
            right = 2 * node_id + 2
            threshold = float(borders[feature_id][tree.cut[node_id]])
            missing_child = left if tree.missing_left[node_id] else right
            node = Node(
                tree_no,
                node_id,
                features[feature_id],
                threshold,
                left,
                right,
                missing_child,
            )
        else:
            node = Node(tree_no, node_id, leaf_value=float(tree.value[node_id]))
        count, gradient, hessian = sums[:, node_id].tolist()
        yield FittedNode(node, int(count), gradient, hessian)
