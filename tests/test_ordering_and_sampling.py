"""Tests for row numbering, order statistics, splits and sampling against in-memory sorting."""

import math
from unittest import mock

import numpy as np
import pytest
from pyspark.sql.functions import desc

from tests.support import collect_sorted
from tillwatch.bounded import collect_bounded, create_local_df
from tillwatch.operators import ordering, profiling, sampling
from tillwatch.queries import features as feature_queries
from tillwatch.schemas import DOUBLE, STRING, build_schema
from tillwatch.sources.inputs import read_input

pytestmark = pytest.mark.usefixtures("many_partitions")

NUM_ROWS = 5000


@pytest.fixture
def rows(spark):
    """Return a DataFrame of IDs with many tied scores and a skewed group key."""
    return spark.range(NUM_ROWS, numPartitions=5).selectExpr(
        "id", "id % 3 AS score", "if(id % 10 < 7, 0, id % 10) AS grp"
    )


def test_rows_are_numbered_across_partitions(rows):
    numbered_df = ordering.number_rows(rows, [desc("score"), "id"])
    expected = sorted(range(NUM_ROWS), key=lambda i: (-(i % 3), i))
    assert collect_sorted(numbered_df, "row_no", "id") == list(enumerate(expected, 1))


@pytest.mark.parametrize(
    ("limit", "offset", "numbers"),
    [
        (2, 3, [4, 5]),
        (0, 0, []),
        (None, NUM_ROWS - 1, [NUM_ROWS]),
        (10**6, NUM_ROWS - 1, [NUM_ROWS]),
    ],
)
def test_pagination_preserves_global_row_numbers(rows, limit, offset, numbers):
    page_df = ordering.paginate_rows(rows, ["id"], limit, offset)
    assert collect_sorted(page_df, "row_no", "id") == [
        (row_no, NUM_ROWS - row_no) for row_no in numbers
    ]


@pytest.mark.parametrize("floor_place", [150, 1], ids=["good_floor", "floor_too_high"])
@pytest.mark.parametrize(
    "key", ["timestamp_micros(score)", "if(id % 9 = 0, score, NULL)"]
)
def test_top_n_is_exact_for_large_n(rows, key, floor_place):
    keyed_df = rows.selectExpr("id", f"{key} AS key")
    with mock.patch.object(ordering, "_FLOOR_PLACE", floor_place):
        top_df = ordering.get_top_rows(keyed_df, ["key", "id"], 1500)
    ascending_ids = [row_id for _, row_id in collect_sorted(keyed_df, "key", "id")]
    assert collect_sorted(top_df, "row_no", "id") == list(
        enumerate(ascending_ids[::-1][:1500], 1)
    )


@pytest.mark.parametrize("count", [3, 1200])
def test_top_n_per_group_matches_pandas(rows, count):
    pdf = rows.toPandas().sort_values("id")
    pdf["row_no"] = pdf.groupby("grp").cumcount() + 1
    expected = sorted(
        pdf.loc[pdf["row_no"] <= count, ["id", "row_no"]].itertuples(index=False)
    )
    ranked_df = ordering.get_top_rows_per_group(rows, "grp", ["id"], count)
    assert collect_sorted(ranked_df, "id", "row_no") == expected
    assert (
        collect_sorted(
            sampling.get_earliest_per_group(rows, "grp", "id", count), "id", "row_no"
        )
        == expected
    )


def test_collect_bounded_raises_instead_of_truncating(rows):
    with pytest.raises(ValueError, match="at most 10 rows"):
        collect_bounded(rows, 10, "rows")


def test_exact_quartiles_match_numpy(spark):
    rng = np.random.default_rng(1)
    groups = {
        "tail": np.r_[rng.lognormal(5, 3, 4001), np.zeros(2000), -0.0],
        "pair": np.array([-1.0, 2.0]),
        "single": np.array([7.0]),
    }
    records = [(name, value) for name, values in groups.items() for value in values]
    df = create_local_df(spark, records, build_schema(name=STRING, value=DOUBLE))
    summary = collect_sorted(
        profiling.summarize(df, ["name"]), "name", "q25", "q50", "q75"
    )
    assert len(summary) == len(groups)
    for name, *quartiles in summary:
        assert quartiles == pytest.approx(np.quantile(groups[name], [0.25, 0.5, 0.75]))


def test_constant_column_histogram_has_unit_range(spark):
    df = create_local_df(
        spark, [("a", 3.0)] * 4, build_schema(name=STRING, value=DOUBLE)
    )
    histogram_df = profiling.compute_histograms(df, ["name"], bins=2)
    assert collect_sorted(histogram_df) == [
        ("a", 0, 2.5, 3.0, 0),
        ("a", 1, 3.0, 3.5, 4),
    ]


def test_sample_is_exact_uniform_and_independent_of_partitioning(rows):
    ids = collect_sorted(sampling.exact_sample(rows, "id", 1000), "id")
    assert len(set(ids)) == len(ids) == 1000
    assert np.mean(ids) == pytest.approx(NUM_ROWS / 2, rel=0.05)
    assert (
        collect_sorted(sampling.exact_sample(rows.repartition(3), "id", 1000), "id")
        == ids
    )
    assert collect_sorted(sampling.exact_sample(rows, "id", 1000, seed=1), "id") != ids


@pytest.mark.parametrize(
    ("size", "expected"), [(0, 0), (NUM_ROWS, NUM_ROWS), (NUM_ROWS + 1, NUM_ROWS)]
)
def test_sample_size_is_capped_at_row_count(rows, size, expected):
    assert sampling.exact_sample(rows, "id", size).count() == expected


def test_only_transfers_and_cash_outs_are_sampled(spark, sample_dir):
    sample_pdf = feature_queries.fixed_size_sample(
        spark, sample_dir, size=3000
    ).toPandas()
    assert len(sample_pdf) == 3000
    assert set(sample_pdf["type"].str.strip().str.upper()) == {"TRANSFER", "CASH_OUT"}


def test_stratified_holdout_is_exact_even_for_tiny_classes(spark):
    class_sizes = {0: 1, 1: 2, 2: 3, 3: 8, 4: 986}
    labeled_df = spark.range(1000).selectExpr(
        "id", "size(filter(array(1, 3, 6, 14), x -> x <= id)) y"
    )
    holdout_df = labeled_df.where(sampling.stratified_holdout(labeled_df, "id", "y"))
    expected = [
        (label, round(0.2 * n)) for label, n in class_sizes.items() if round(0.2 * n)
    ]
    assert collect_sorted(holdout_df.groupBy("y").count()) == expected
    shuffled_df = labeled_df.repartition(7)
    assert collect_sorted(
        shuffled_df.where(sampling.stratified_holdout(shuffled_df, "id", "y"))
    ) == collect_sorted(holdout_df)


def test_split_queries_hold_out_20_percent(spark, sample_dir):
    stratified_pdf = feature_queries.stratified_split(spark, sample_dir).toPandas()
    for _, splits in stratified_pdf.groupby("isfraud", dropna=False)["split"]:
        assert (splits == "validation").sum() == round(0.2 * len(splits))
    log_df = read_input(spark, sample_dir, "transaction_log")
    random_split_pdf = (
        feature_queries.random_split(spark, sample_dir)
        .join(log_df, "log_id")
        .toPandas()
    )
    assert len(random_split_pdf) == log_df.count()
    for _, splits in random_split_pdf.groupby((random_split_pdf["step"] - 1) // 24)[
        "split"
    ]:
        assert abs((splits == "test").sum() - 0.2 * len(splits)) <= 2 * math.sqrt(
            len(splits)
        )
