"""Brute-force, round-trip and restart checks of models, ingest, store and stream."""

from __future__ import annotations

import datetime as dt
import json
import tempfile

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import regression
from panelcast.sources import files
from panelcast.sources.tables import SCHEMAS, read_table


def _uneven_rows(n, p):
    """Features on very different scales and levels, one of them the mean of two others."""
    rng = np.random.default_rng(2)
    x = rng.normal(size=(n, p)) * 10.0 ** rng.integers(-1, 6, p) + 10.0 ** rng.integers(0, 6, p)
    x[:, 1] = (x[:, 0] + x[:, 2]) / 2
    return x, (x[:, 3] - x[:, 3].mean()) / x[:, 3].std() + rng.normal(size=n) + 7


@pytest.mark.parametrize("n", [30, 200])
def test_least_squares_and_ridge_match_a_row_level_solve(n):
    x, y = _uneven_rows(n, 8)
    xc, yc = x - x.mean(0), y - y.mean()
    rows = np.column_stack([np.ones(n), x, y])
    factors = np.vstack([regression.triangle(rows[:25]), regression.triangle(rows[25:])])
    intercept, b = regression.fit_factor(factors, "linear_regression")
    scale = xc.std(0)
    best = np.linalg.lstsq(xc / scale, yc, rcond=1e-12)[0] / scale
    assert np.allclose(xc @ b, xc @ best, atol=1e-7)
    assert intercept == pytest.approx(y.mean() - x.mean(0) @ b)
    null = np.array([0.5, -1, 0.5, *[0] * 5])  # moving along it changes no prediction
    assert abs(null @ b) < 1e-9 * np.abs(b).max()
    _, ridge = regression.fit_factor(factors, "ridge_regression")
    gradient = xc.T @ (yc - xc @ ridge) - ridge
    assert np.allclose(gradient / np.linalg.norm(xc, axis=0), 0, atol=1e-7)


@pytest.mark.parametrize(("model", "l1", "l2"), [("lasso_regression", 0.1, 0.0), ("elastic_net_regression", 0.05, 0.025)])
def test_lasso_and_elastic_net_reach_the_minimum(model, l1, l2):
    n = 200
    x, y = _uneven_rows(n, 10)
    xc, yc = x - x.mean(0), y - y.mean()
    _, b = regression.fit_factor(np.column_stack([np.ones(n), x, y]), model)

    def objective(v):
        return ((yc - xc @ v) ** 2).sum() / 2 / n + l1 * np.abs(v).sum() + l2 * v @ v

    best = np.zeros(10)
    for _ in range(5000):
        for j in range(10):
            pull = xc[:, j] @ (yc - xc @ best + xc[:, j] * best[j]) / n
            best[j] = np.sign(pull) * max(abs(pull) - l1, 0.0) / (xc[:, j] @ xc[:, j] / n + 2 * l2)
    assert objective(b) <= objective(best) * (1 + 1e-6)


def test_fold_coefficients_use_the_training_years(spark):
    rng = np.random.default_rng(3)
    rows = [
        (f"A{i:02d}", year, [float(v) for v in rng.normal(size=3) + 1e6], float(rng.normal()) if i % 7 else None)
        for i in range(40) for year in range(2000, 2006)
    ]
    lp = spark.createDataFrame(rows, "iso3 string, year int, x array<double>, _l0 double")
    folds = spark.createDataFrame([("t", 5, 1, 2003, 2004)], "target string, horizon int, fold int, train_end_year int, test_year int")
    for groups, years in ((None, (2000, 2001, 2002, 2003)), (3, (2000, 2002, 2003))):
        wanted = folds if groups is None else folds.withColumn("group", F.lit(0))
        got = regression.exact_fold_coefficients(lp, [("t", 5)], 3, wanted, ["linear_regression"], groups)["linear_regression"].collect()
        kept = [r for r in rows if r[3] is not None and r[1] in (years if groups is None else [y for y in range(2000, 2004) if y % 3])]
        x, y = np.array([r[2] for r in kept]), np.array([r[3] for r in kept])
        best = np.linalg.lstsq(x - x.mean(0), y - y.mean(), rcond=None)[0]
        assert len(got) == 1 and np.allclose(got[0]["coef"], best, atol=1e-8)


def _pages(spark):
    # Made-up API page bodies for the test, including broken ones.
    good = json.dumps([{"page": 1}, [
        {"country": {"id": "AA", "value": "Aland"}, "countryiso3code": "AAA", "date": "2023", "value": 1.5},
        {"country": {"id": "AA", "value": "Aland"}, "countryiso3code": "AAA", "date": "2024", "value": " 2.5 "},
        {"country": {"id": "AA", "value": "Aland"}, "countryiso3code": "", "date": "2024", "value": ".."},
        {"country": {"id": "AA", "value": "Aland"}, "countryiso3code": None, "date": "2024", "value": 3},
        {"country": {"id": "AA", "value": "Aland"}, "countryiso3code": "AAA", "date": "x", "value": 3},
        {"country": {"id": "AA", "value": "Aland"}, "countryiso3code": "AAA", "date": "2022", "value": "NaN"},
    ]])
    t = dt.datetime(2025, 1, 1)
    rows = [(1, "gdp_per_capita", 1, t, good), (2, "gdp_per_capita", 1, t, '[{"page":1},null]'),
            (3, "gdp_per_capita", 1, t, '[{"page":1},[{"countryiso3code":"A'), (4, "gdp_per_capita", 1, t, '{"a":1}')]
    return spark.createDataFrame(rows, SCHEMAS["indicator_pages"])


def test_metrics_csv_round_trip_is_exact(spark, small_dir):
    m = read_table(spark, small_dir, "model_metrics")
    # Made-up model names with commas and quotes to stress the CSV quoting.
    odd = spark.createDataFrame([("t", 5, 'a,"b"', 1, 2, None, 0.1, None, 1e-300, 3, None),
                                 ("t", 5, "", 1, 2, 1.0 / 3.0, None, None, None, 1, None)], SCHEMAS["model_metrics"])
    src = m.unionByName(odd)
    path = tempfile.mkdtemp(prefix="csv-test-") + "/m"
    files.write_csv(src, path)
    back = files.read_csv(spark, path, SCHEMAS["model_metrics"])
    assert back.exceptAll(src).count() == 0 and src.exceptAll(back).count() == 0


def test_large_level_features_stay_exact(spark):
    rng = np.random.default_rng(5)
    rows = []
    for i in range(50):
        for year in range(2000, 2006):
            x = [1e6 + rng.normal(), 5e4 + 10 * rng.normal(), rng.normal()]
            rows.append((f"A{i:02d}", year, x, 2.0 * (x[0] - 1e6) - 0.1 * (x[1] - 5e4) + rng.normal(scale=0.01)))
    lp = spark.createDataFrame(rows, "iso3 string, year int, x array<double>, _l0 double")
    folds = spark.createDataFrame([("t", 5, 1, 2005, 2006)], "target string, horizon int, fold int, train_end_year int, test_year int")
    fitted = regression.exact_fold_coefficients(lp, [("t", 5)], 3, folds, ["linear_regression"])["linear_regression"].first()
    assert np.allclose(fitted["coef"], [2.0, -0.1, 0.0], atol=1e-2)
