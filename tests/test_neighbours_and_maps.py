"""Tests for nearest-neighbour search, class rebalancing and 2D projections against brute force."""

import numpy as np
import pandas as pd
import pytest

from tests.support import run_sql
from tillwatch.bounded import create_local_df
from tillwatch.queries import features, features_sql
from tillwatch.schemas import DOUBLE, LONG, MONEY_COLUMNS, build_schema

AXES = ("x", "y", "z")
PROJECTION_COLUMNS = ["component_1", "component_2"]


def make_points_df(spark, points):
    schema = build_schema(id=LONG, **dict.fromkeys(AXES, DOUBLE))
    return create_local_df(
        spark, [(i, *point) for i, point in enumerate(points)], schema
    )


def brute_force(points, k):
    """Return each point's k nearest neighbours (lower index first on ties) and the distance matrix."""
    points = np.asarray(points, float)
    distances = np.sqrt(sum(np.subtract.outer(axis, axis) ** 2 for axis in points.T))
    np.fill_diagonal(distances, np.inf)
    return np.argsort(distances, kind="stable")[:, : min(k, len(points) - 1)], distances


def neighbour_recall(points, projected_points):
    """Return the mean fraction of each point's ten nearest neighbours preserved by the projection."""
    before, after = (
        brute_force(coords, 10)[0] for coords in (points, projected_points)
    )
    return (before[:, :, None] == after[:, None, :]).any(axis=2).mean()


@pytest.fixture(scope="module")
def awkward_points():
    """Return long-tailed points, grid points with tied distances, many duplicates and an outlier."""
    rng = np.random.default_rng(2)
    point_sets = [
        rng.lognormal(size=(1200, 3)),
        rng.integers(6, size=(500, 3)),
        np.ones((800, 3)),
    ]
    return rng.permutation(np.vstack([*point_sets, [1e6, 0, 0]]))


def test_approximate_search_prunes_cells_and_maintains_recall(spark, sample_dir):
    index_columns = ["id", "neighbour_rank"]
    approx_pdf = (
        features.minority_neighbours_approx(spark, sample_dir)
        .toPandas()
        .set_index(index_columns)
    )
    exact_pdf = (
        run_sql(sample_dir, features_sql.MINORITY_NEIGHBOURS)
        .to_pandas()
        .set_index(index_columns)
    )
    assert sorted(approx_pdf.index) == sorted(exact_pdf.index)
    radius = exact_pdf["distance"].groupby("id").transform("max")[approx_pdf.index]
    assert 0.92 <= (approx_pdf["distance"] <= radius + 1e-9).mean() < 1


def test_smote_interpolates_between_exact_neighbours(spark, sample_dir):
    balanced_pdf = features.smote_rebalance(spark, sample_dir).toPandas()
    input_pdf = (
        run_sql(sample_dir, features_sql.LABELED_FEATURES)
        .to_pandas()
        .set_index("id")
        .fillna(0)
    )
    neighbours_pdf = run_sql(sample_dir, features_sql.MINORITY_NEIGHBOURS).to_pandas()
    original_pdf = balanced_pdf[~balanced_pdf["synthetic"]]
    synthetic_pdf = balanced_pdf[balanced_pdf["synthetic"]]

    assert sorted(original_pdf["base_id"]) == sorted(input_pdf.index)
    assert np.allclose(
        original_pdf[input_pdf.columns].astype(float),
        input_pdf.loc[original_pdf["base_id"]].astype(float),
    )
    assert balanced_pdf["isfraud"].mean() == 0.5
    neighbour_pairs = pd.MultiIndex.from_frame(neighbours_pdf[["id", "neighbour_id"]])
    assert (
        pd.MultiIndex.from_frame(synthetic_pdf[["base_id", "neighbour_id"]])
        .isin(neighbour_pairs)
        .all()
    )
    base, neighbour = (
        input_pdf.loc[synthetic_pdf[key]].to_numpy(float)
        for key in ("base_id", "neighbour_id")
    )
    weights = synthetic_pdf[["gap"]].to_numpy() * input_pdf.columns.isin(MONEY_COLUMNS)
    assert np.allclose(
        synthetic_pdf[input_pdf.columns].to_numpy(float),
        base + weights * (neighbour - base),
    )
    assert np.quantile(synthetic_pdf["gap"], [0, 0.3, 1]) == pytest.approx(
        [0, 0.3, 1], abs=0.02
    )
    base_counts = synthetic_pdf["base_id"].value_counts()
    assert (
        len(base_counts) == input_pdf["isfraud"].sum()
        and base_counts.var() < 1.5 * base_counts.mean()
    )
