"""Jobs on panels of any size: short plans, rows that stay in place, and work spread over tasks."""

from __future__ import annotations

from datetime import datetime

import numpy as np
import pytest

from panelcast.catalog import SIDE_TABLES, TARGETS
from panelcast.operators import  regression
from panelcast.operators.history import realtime_backtest
from panelcast.plans import  inputs, model_jobs
from panelcast.sources.tables import SCHEMAS


def plan(df) -> str:
    return df._jdf.queryExecution().toString()


@pytest.fixture
def few_areas(spark, tmp_path) -> str:
    """A data folder with made-up observations of seven areas and empty side tables."""
    at = datetime(2025, 1, 1)
    rows = [(m, f"Area {i}", f"A{i}", year, float(i * year % 11), at) for m in ("internet_users", "gdp_growth") for i in range(7) for year in (2000, 2001)]
    for name in ("indicator_obs", *SIDE_TABLES):
        spark.createDataFrame(rows if name == "indicator_obs" else [], SCHEMAS[name]).write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


SERIES = [("a", f"A{i}", 2000 + t, float((i * t) % 7) if t % 5 else None) for i in range(40) for t in range(i)]


def test_test_rows_stay_where_their_features_are(spark):
    rows = [(f"A{i}", 2000 + t, [float(i), float(t)], float(i + t) if i else None) for i in range(3) for t in range(5)]
    lp = spark.createDataFrame(rows, "iso3 string, year int, x array<double>, _l0 double")
    folds = spark.createDataFrame([("t", 5, 1, 2001, 2002), ("t", 5, 2, 2002, 2003)], "target string, horizon int, fold int, train_end_year int, test_year int")
    found = regression.fold_test_rows(lp, [("t", 5)], folds)
    assert "hashpartitioning" not in plan(found)
    assert sorted((r["fold"], r["iso3"], r["year"], r["label"], *r["x"]) for r in found.collect()) == [
        (f, f"A{i}", 2001 + f, float(i + f + 1), float(i), float(f + 1)) for f in (1, 2) for i in (1, 2)
    ]


def test_ensemble_members_predict_the_test_rows_in_place(spark):
    x = np.random.default_rng(8).normal(size=(40, 5, 2))
    rows = [(f"A{i}", 2000 + t, x[i, t].tolist(), float(x[i, t].sum() + i % 3)) for i in range(40) for t in range(5)]
    lp = spark.createDataFrame(rows, "iso3 string, year int, x array<double>, _l0 double")
    folds = spark.createDataFrame([("t", 5, 1, 2002, 2003)], "target string, horizon int, fold int, train_end_year int, test_year int")
    joined = regression.fold_test_rows(lp, [("t", 5)], folds).drop("x")
    found = [
        {(r["model"], r["iso3"]): r["prediction"] for r in model_jobs.five_predictions(lp, [("t", 5)], 2, rows, folds).collect()} for rows in (None, joined)
    ]
    assert len(found[0]) == 5 * 40 and found[0] == pytest.approx(found[1])


def test_realtime_backtest_sends_a_series_once(spark):
    rows = [(TARGETS[0], "Area", "A", 1995 + t, float(t), datetime(1996 + t, 1, 1)) for t in range(20)]
    found = realtime_backtest(spark.createDataFrame(rows, SCHEMAS["indicator_obs"]), 2000, 2004)
    assert "Join" not in plan(found) and {r["areas"] for r in found.collect()} == {1}


def test_points_to_cluster_come_without_lags_but_equal_the_feature_panel(spark, few_areas):
    base, features = inputs.base_panel(spark, few_areas), inputs.feature_panel(spark, few_areas)
    assert "_lag" not in plan(base) and "_lag" in plan(features)
    assert set(base.collect()) == set(features.select(*base.columns).collect())


#: Rows of two areas with both labels and of others with one or none.
LABELS = [(f"A{i}", 2000 + t, [float(i * t % 5), float(t), float(i)], float(i + t) if i % 3 else None, float(i * t) if i % 4 < 2 else None)
          for i in range(30) for t in range(5)]


def test_labels_share_the_factor_of_their_common_rows():
    known = np.array([[True, True], [True, False], [False, False], [True, True]])
    assert [(has, rows.tolist()) for has, rows in regression.label_groups(known)] == [((0,), [1]), ((0, 1), [0, 3])]
    held = [(0,), (1,), (0, 1), (7,), (8,)]
    assert [(has, rows.tolist()) for has, rows in regression.label_groups(known, held)] == [((0,), [0, 1, 3]), ((1,), [0, 3])]


def test_shared_factors_hold_every_labelled_row(spark):
    lp = spark.createDataFrame(LABELS, "iso3 string, year int, x array<double>, _l0 double, _l1 double")
    found = {(r["target"], r["year"]): np.frombuffer(r["factor"]).reshape(-1, 5) for r in regression.year_factors(lp, [("a", 1), ("b", 2)], 3).collect()}
    assert len(found) == 10
    for (target, year), factor in found.items():
        rows = np.array([[1, *x, y] for _, t, x, *ys in LABELS for y in [ys["ab".index(target)]] if t == year and y is not None])
        np.testing.assert_allclose(factor.T @ factor, rows.T @ rows, atol=1e-9)


def test_folds_are_predicted_where_their_features_are(spark):
    lp = spark.createDataFrame(LABELS, "iso3 string, year int, x array<double>, _l0 double, _l1 double")
    folds = spark.createDataFrame([("a", 1, 1, 2002, 2003), ("b", 2, 1, 2002, 2004)], "target string, horizon int, fold int, test_year int, test_end_year int")
    coefs = spark.createDataFrame([("a", 1, 1, 1.0, [1.0, 0.0, 2.0]), ("b", 2, 1, 0.0, [0.0, 1.0, 0.0])], "target string, horizon int, fold int, intercept double, coef array<double>")
    found = regression.fold_predictions(lp, [("a", 1), ("b", 2)], folds, coefs)
    assert "hashpartitioning" not in plan(found)
    expected = {("a", n, t, y, 1 + x[0] + 2 * x[2]) for n, t, x, y, _ in LABELS if y is not None and 2002 <= t <= 2003}
    expected |= {("b", n, t, y, x[1]) for n, t, x, _, y in LABELS if y is not None and t >= 2002}
    assert {(r["target"], r["iso3"], r["year"], r["label"], r["prediction"]) for r in found.collect()} == expected
    assert regression.fold_predictions(lp, [("a", 1), ("b", 2)], folds.limit(0), coefs).count() == 0


def test_features_equal_in_training_share_their_slope():
    rng = np.random.default_rng(10)
    large, small = rng.normal(size=400) * 1e11, rng.normal(size=(400, 2))
    x = np.column_stack([large, small, large, large])
    y = large * 3e-11 + small @ [1.0, 2.0]
    for parts in (1, 7):
        factors = [regression.triangle(r) for r in np.array_split(np.column_stack([np.ones(400), x, y]), parts)]
        _, slopes = regression.fit_factor(np.vstack(factors), "linear_regression")
        np.testing.assert_allclose(slopes, [1e-11, 1, 2, 1e-11, 1e-11], rtol=1e-9)
        _, slopes = regression.fit_factor(np.vstack(factors), "ridge_regression")
        np.testing.assert_allclose(slopes, [1e-11, 1, 2, 1e-11, 1e-11], rtol=0.02)
        assert slopes[0] == slopes[3] == slopes[4]
