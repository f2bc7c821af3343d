"""Tests for feature engineering, tree scoring and gradient boosting."""

import math
from unittest import mock

import numpy as np
import pytest
from pyspark import cloudpickle

from tests.support import (
    FULL_BOOST_SETTINGS,
    make_amount_model,
    make_df,
    make_log_row,
    pairwise_auc,
    collect_sorted,
    write_tables,
)
from tillwatch.functions.draws import random_bits, scrambled
from tillwatch.learning import boosting, growing
from tillwatch.learning.boosting import BoostSettings, fit_trees
from tillwatch.learning.features import (
    Feature,
    build_feature_matrix,
    feature_values,
    fit_features,
)
from tillwatch.learning.growing import Tree
from tillwatch.learning.trees import Node, TreeModel
from tillwatch.operators.training_sets import (
    build_master_examples,
    filter_usable_examples,
)
from tillwatch.queries import models as queries
from tillwatch.schemas import BOOLEAN, LONG, TRANSACTION_LOG, build_schema
from tillwatch.session import with_setting
from tillwatch.sources.inputs import read_input
from tillwatch.sources.models import load_model

EXAMPLE_SCHEMA = build_schema(TRANSACTION_LOG, id=LONG, label=BOOLEAN)


def test_scaling_ignores_missing_values_and_maps_constants_to_zero(spark):
    amounts = [1.0, 3.0, math.nan, math.inf, None]
    rows = [
        make_log_row(i, amount=amount, oldbalanceorg=0.1)
        for i, amount in enumerate(amounts)
    ]
    df = make_df(spark, TRANSACTION_LOG, rows)
    features_df = build_feature_matrix(df, fit_features(df), "log_id")
    assert collect_sorted(
        features_df, "log_id", "amount", "oldbalanceorg", "newbalanceorig"
    ) == [
        (i, scaled, 0.0, None) for i, scaled in enumerate([-1.0, 1.0, None, None, None])
    ]


def test_feature_vector_uses_stored_feature_definitions(spark):
    features = [Feature("type_DEBIT"), Feature("amount", 4.0, 0.0), Feature("retired")]
    df = make_df(spark, TRANSACTION_LOG, [make_log_row(1, type="\tdebit")])
    assert collect_sorted(df.select(feature_values(features))) == [(1.0, 6.0, 0.0)]


def test_scoring_matches_reference_tree_traversal(spark):
    rng = np.random.default_rng(9)
    feature_names = ["amount", "oldbalanceorg", "newbalanceorig"]

    def build_tree(tree_no, node_no, depth):
        if depth == 0:
            return [Node(tree_no, node_no, leaf_value=rng.normal() / 5)]
        children = [
            3 * node_no + 1,
            3 * node_no + 2,
            3 * node_no + int(rng.integers(1, 4)),
        ]
        split = Node(
            tree_no,
            node_no,
            rng.choice(feature_names),
            float(rng.integers(8)),
            *children,
        )
        return [
            split,
            *(
                node
                for c in set(children)
                for node in build_tree(tree_no, c, depth - 1)
            ),
        ]

    trees = [
        {node.node_no: node for node in build_tree(i, 0, i % 8)} for i in range(70)
    ]

    def traverse_tree(tree, row):
        node = tree[0]
        while node.leaf_value is None:
            value = row[node.feature_name]
            child_no = node.left_node if value < node.split_value else node.right_node
            node = tree[child_no if math.isfinite(value) else node.missing_node]
        return node.leaf_value

    values = rng.choice([*np.arange(-1, 9, 0.5), math.nan, math.inf], (300, 3))
    rows = [
        make_log_row(i, **dict(zip(feature_names, row, strict=True)))
        for i, row in enumerate(values)
    ]
    nodes = [node for tree in trees for node in tree.values()]
    model = TreeModel([Feature(name, 0.0, 1.0) for name in feature_names], nodes)
    scored = collect_sorted(
        model.score(make_df(spark, TRANSACTION_LOG, rows)), "log_id", "predict_proba"
    )
    margins = np.array(
        [sum(traverse_tree(tree, row) for tree in trees) for row in rows]
    )
    assert [score for _, score in scored] == pytest.approx(1 / (1 + np.exp(-margins)))


def test_scoring_rejects_tree_with_cycle(spark):
    model = TreeModel(
        [Feature("amount", 0.0, 1.0)], [Node(0, 0, "amount", 1.0, 0, 0, 0)]
    )
    with pytest.raises(ValueError, match="cycle"):
        model.score(make_df(spark, TRANSACTION_LOG, []))


@pytest.mark.parametrize("kept", ["model_features", "model_nodes"])
def test_loading_incomplete_model_raises(spark, tmp_path, kept):
    with pytest.raises(FileNotFoundError):
        load_model(spark, str(tmp_path))
    with pytest.raises(FileNotFoundError):
        load_model(
            spark, write_tables(tmp_path, **{kept: make_amount_model(1.0)[kept]})
        )


def test_splits_use_all_rows_regardless_of_sample_size(spark):
    rng = np.random.default_rng(3)
    values = rng.integers(0, 3, (2000, 4))
    labels = rng.random(2000) < 0.2 + values @ [0.04, 0.06, 0.08, 0.1]
    rows = [(i, bool(labels[i]), *values[i].tolist()) for i in range(2000)]
    train_df = spark.createDataFrame(
        rows, "id long, label boolean, a int, b int, c int, d int"
    )

    def fit_splits(split_rows):
        fitted_nodes = fit_trees(
            train_df, list("abcd"), BoostSettings(2, 3, split_rows=split_rows)
        )
        return [(*fitted.node[:4], fitted.row_count) for fitted in fitted_nodes]

    assert fit_splits(60) == fit_splits(250_000)


def test_distributed_fit_matches_local_fit_in_about_one_pass_per_tree(spark):
    train_df = spark.range(3000).selectExpr(
        "id",
        "hash(id, 1) AS a",
        "nullif(id % 7, 0) AS b",
        "hash(id, 1) / 2 > hash(id) AS label",
    )
    original_sums = boosting._DistributedRows.sums
    with (
        mock.patch.multiple(
            boosting, _MIN_ROWS_PER_TASK=500, _FAN_IN=2, _TREES_PER_CHECKPOINT=3
        ),
        mock.patch.object(
            boosting._DistributedRows, "sums", autospec=True, side_effect=original_sums
        ) as sums_spy,
    ):
        distributed_nodes = fit_trees(
            train_df, ["a", "b"], BoostSettings(8, 3, column_sample=1.0)
        )
    assert sums_spy.call_count == 8 + 3
    local_nodes = fit_trees(
        train_df, ["a", "b"], BoostSettings(8, 3, column_sample=1.0, local_rows=3000)
    )
    assert [(*fitted.node[:-1], fitted.row_count) for fitted in distributed_nodes] == [
        (*fitted.node[:-1], fitted.row_count) for fitted in local_nodes
    ]
    assert [n.gradient_sum for n in distributed_nodes] == pytest.approx(
        [n.gradient_sum for n in local_nodes]
    )


def test_each_exported_tree_subsamples_rows_and_features(spark, tiny_dir, tmp_path):
    nodes_pdf = queries.export_boosted_model(spark, tiny_dir).toPandas()
    num_rows = filter_usable_examples(
        build_master_examples(read_input(spark, tiny_dir, "all_transactions"))
    ).count()
    sample_sizes = nodes_pdf[nodes_pdf["node_no"] == 0]["row_count"]
    assert len(sample_sizes) == 400 and sample_sizes.nunique() > 20
    assert (sample_sizes - 0.8 * num_rows).abs().max() <= 2 * num_rows**0.5
    assert nodes_pdf.groupby("tree_no")["feature_name"].nunique().max() <= 7
    model_only_dir = write_tables(tmp_path, **make_amount_model(1.0))
    assert queries.export_boosted_model(spark, model_only_dir).isEmpty()


def test_model_trained_on_master_table_has_high_auc_on_log(spark, rough_dir):
    scored_pdf = queries.saved_model_scoring(
        spark, rough_dir, FULL_BOOST_SETTINGS
    ).toPandas()
    assert (scored_pdf["prediction"] == (scored_pdf["predict_proba"] >= 0.5)).all()
    labeled_pdf = scored_pdf.dropna(subset="isfraud")
    assert pairwise_auc(labeled_pdf["isfraud"], labeled_pdf["predict_proba"]) >= 0.95


def test_rows_with_identical_bins_are_grouped_for_tree_traversal(spark):
    train_df = spark.range(6000).selectExpr(
        "id", "hash(id) AS a", "hash(id, 1) > a AS label"
    )
    settings = BoostSettings(3, 2, local_rows=6000)
    with mock.patch.object(
        Tree, "leaves", autospec=True, side_effect=Tree.leaves
    ) as leaves_spy:
        fitted_nodes = fit_trees(train_df, ["a"], settings)
    assert (
        max(call.args[1].shape[1] for call in leaves_spy.call_args_list)
        <= 2 * settings.bins
    )

    bits = train_df.select(
        random_bits(train_df["id"], settings.seed, "boosting")
    ).toArrow()
    row_seeds = bits[0].to_numpy().view(np.uint64)
    uniform_draws = (
        (scrambled(row_seeds + np.uint64(tree_no)) >> 11) / 2**53
        for tree_no in range(3)
    )
    root_counts = [
        fitted.row_count for fitted in fitted_nodes if fitted.node.node_no == 0
    ]
    assert root_counts == [
        (draws < settings.row_sample).sum() for draws in uniform_draws
    ]


def test_tasks_per_pass_are_capped_at_default_parallelism(spark):
    sc = spark.sparkContext
    job_group = "one boosting pass"
    train_df = spark.range(2000).selectExpr(
        "id", "hash(id) AS a", "id % 3 = 0 AS label"
    )
    original_sums = boosting._DistributedRows.sums

    def run_sums_in_job_group(*args):
        sc.setLocalProperty("spark.jobGroup.id", job_group)
        try:
            return original_sums(*args)
        finally:
            sc.setLocalProperty("spark.jobGroup.id", None)

    with (
        with_setting(
            spark, "spark.sql.shuffle.partitions", str(3 * sc.defaultParallelism)
        ),
        mock.patch.object(boosting, "_MIN_ROWS_PER_TASK", 1),
        mock.patch.object(boosting._DistributedRows, "sums", run_sums_in_job_group),
    ):
        fit_trees(train_df, ["a"], BoostSettings(1, 0))
    tracker = sc.statusTracker()
    jobs = map(tracker.getJobInfo, tracker.getJobIdsForGroup(job_group))
    stages = (
        tracker.getStageInfo(stage_id) for job in jobs for stage_id in job.stageIds
    )
    assert max(stage.numTasks for stage in stages if stage) == sc.defaultParallelism


def test_group_spanning_blocks_and_tasks_matches_local_fit(spark):
    train_df = spark.range(3000).selectExpr(
        "id",
        "if(id % 3 = 0, hash(id), 0) AS a",
        "id % 3 = 0 AND hash(id, 1) > a AS label",
    )
    with (
        with_setting(spark, "spark.sql.execution.arrow.maxRecordsPerBatch", "100"),
        mock.patch.multiple(boosting, _MIN_ROWS_PER_TASK=700, _ROWS_PER_BLOCK=200),
    ):
        distributed_nodes = fit_trees(train_df, ["a"], BoostSettings(3, 2))
    local_nodes = fit_trees(train_df, ["a"], BoostSettings(3, 2, local_rows=3000))
    assert len(distributed_nodes) > 3
    for actual, expected in zip(distributed_nodes, local_nodes, strict=True):
        assert (*actual.node, *actual[1:]) == pytest.approx(
            (*expected.node, *expected[1:])
        )


def test_row_sampling_runs_once_per_tree_regardless_of_pass_count(spark):
    train_df = spark.range(3000).selectExpr("id", "id % 5 AS a", "id % 7 < a AS label")
    with mock.patch.object(
        growing, "scrambled", side_effect=scrambled
    ) as scrambled_spy:
        fitted_nodes = fit_trees(
            train_df, ["a"], BoostSettings(9, 3, row_sample=1.0, local_rows=3000)
        )
    assert sum(len(call.args[0]) for call in scrambled_spy.call_args_list) == 9 * 3000
    assert [
        fitted.row_count for fitted in fitted_nodes if fitted.node.node_no == 0
    ] == [3000] * 9


def test_boosting_pass_reads_under_one_byte_per_row_for_large_groups(spark):
    train_df = spark.range(200_000).selectExpr(
        "id", "id % 5 AS a", "id % 7 < a AS label"
    )
    original_sums = boosting._DistributedRows.sums
    serialized_sizes = []

    def record_serialized_size(rows, growths):
        serialized_sizes.append(
            len(cloudpickle.dumps(rows._blocks.map(tuple).collect()))
        )
        return original_sums(rows, growths)

    with mock.patch.object(boosting._DistributedRows, "sums", record_serialized_size):
        root, *_ = fit_trees(train_df, ["a"], BoostSettings(1, 1, row_sample=1.0))
    assert root.row_count == 200_000 > max(serialized_sizes)


def test_executors_bin_each_row_once(spark):
    train_df = spark.range(3000).selectExpr(
        "id", "hash(id) AS a", "id % 3 = 0 AS label"
    )
    binned_count = spark.sparkContext.accumulator(0)
    pickled_fn = cloudpickle.dumps(boosting._keyed)

    def count_binned_rows(*args):
        for batch in cloudpickle.loads(pickled_fn)(*args):
            binned_count.add(len(batch))
            yield batch

    with mock.patch.multiple(
        boosting, _MIN_ROWS_PER_TASK=700, _keyed=count_binned_rows
    ):
        root, *_ = fit_trees(train_df, ["a"], BoostSettings(1, 1, row_sample=1.0))
    assert root.row_count == binned_count.value == 3000


def test_skewed_group_is_balanced_across_partitions(spark):
    train_df = spark.range(8000).selectExpr(
        "id", "if(id % 10 = 0, id, 0) AS a", "false AS label"
    )
    original_sums = boosting._DistributedRows.sums
    partition_sizes = []

    def record_partition_sizes(rows, growths):
        partition_sizes[:] = (
            rows._groups.map(lambda groups: len(groups.draws)).glom().map(sum).collect()
        )
        return original_sums(rows, growths)

    with (
        mock.patch.object(boosting, "task_count", return_value=4),
        mock.patch.object(boosting._DistributedRows, "sums", record_partition_sizes),
    ):
        fit_trees(train_df, ["a"], BoostSettings(1, 0))
    assert sum(partition_sizes) == 8000 and partition_sizes == pytest.approx(
        [2000] * 4, rel=0.15
    )
