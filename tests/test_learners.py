"""Tree learners, networks, least squares and the metrics of all splits, on small made-up data."""

from __future__ import annotations

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.operators import regression
from panelcast.plans import model_jobs


def greedy_error(x, y, copies, depth, min_leaf):
    """Squared error of a tree grown by trying every cut of every node."""
    error = lambda rows: float((copies[rows] * (y[rows] - np.average(y[rows], weights=copies[rows])) ** 2).sum())

    def grow(rows, depth):
        best = (error(rows) - 1e-9, None)
        for f in range(x.shape[1]) if depth else ():
            for cut in np.unique(x[rows, f])[:-1]:
                parts = rows[x[rows, f] <= cut], rows[x[rows, f] > cut]
                if min(copies[p].sum() for p in parts) >= min_leaf and sum(map(error, parts)) < best[0]:
                    best = (sum(map(error, parts)), parts)
        return error(rows) if best[1] is None else sum(grow(p, depth - 1) for p in best[1])

    return grow(np.flatnonzero(copies), depth)


def known_function(rng, n):
    x = rng.uniform(-2, 2, (n, 6))
    return x, np.where(x[:, 0] > 0, 3.0, -1.0) + x[:, 1] ** 2


def test_least_squares_is_exact_on_few_rows_with_far_apart_scales():
    rng = np.random.default_rng(5)
    n, p = 412, 300
    base = rng.normal(size=(n, 120))
    x = base @ (rng.normal(size=(120, p)) * (rng.random((120, p)) < 0.05)) + rng.normal(size=(n, p)) * (rng.random(p) < 0.2)
    x = (x + 5) * 10.0 ** rng.uniform(0, 12, p)
    y = base[:, 0] + rng.normal(size=n)
    intercept, slopes = regression.fit_factor(np.column_stack([np.ones(n), x, y]), "linear_regression")
    centred = x - x.mean(axis=0)
    u, s, _ = np.linalg.svd(centred / np.maximum(np.linalg.norm(centred, axis=0), 1e-300), full_matrices=False)
    u = u[:, s > 1e-11 * s[0]]
    left = y - y.mean()
    least = np.sum((left - u @ (u.T @ left)) ** 2)
    assert np.sum((y - intercept - x @ slopes) ** 2) == pytest.approx(least, rel=1e-6)


def test_shortest_solution():
    rng = np.random.default_rng(6)
    a, c = rng.normal(size=(9, 4)), rng.normal(size=4)
    assert regression.shortest_solution(a, c) == pytest.approx(np.linalg.lstsq(a.T, c, rcond=None)[0])


@pytest.fixture(scope="module")
def labelled(spark):
    """Rows of 30 areas over 8 years with two features and one label, and two splits."""
    rng = np.random.default_rng(8)
    rows = [(f"A{a:02d}", 2000 + y, [float(v) for v in x], float(x[0] > 0)) for a in range(30) for y in range(8) for x in [rng.normal(size=2)]]
    lp = spark.createDataFrame(rows, "iso3 string, year int, x array<double>, _l0 double")
    splits = spark.createDataFrame([("t", 5, 1, 2004, 2005, 2005), ("t", 5, 2, 2005, 2006, 2007)],
                                   "target string, horizon int, split int, train_end_year int, test_year int, test_end_year int")
    return lp, splits


def test_the_stack_learns_which_regressors_to_trust(spark):
    # The label is a smooth curve of one feature, which straight lines miss and the kernel regressor finds.
    rng = np.random.default_rng(9)
    rows = [(f"A{a:03d}", 2000 + y, [float(v) for v in x], float(np.cos(2 * x[0]))) for a in range(100) for y in range(8) for x in [rng.normal(size=2)]]
    lp = spark.createDataFrame(rows, "iso3 string, year int, x array<double>, _l0 double").checkpoint()
    folds = spark.createDataFrame([("t", 5, 1, 2005, 2006), ("t", 5, 2, 2006, 2007)], "target string, horizon int, fold int, train_end_year int, test_year int")
    test = lp.join(folds.select("target", "horizon", "fold", F.col("test_year").alias("year")), "year").withColumnRenamed("_l0", "label").drop("x")
    alone = model_jobs.five_predictions(lp, [("t", 5)], 2, test, folds).toPandas()
    stacked = model_jobs.stack_predictions(lp, [("t", 5)], 2, folds, test).toPandas()
    error = lambda found: float(((found["prediction"] - found["label"]) ** 2).mean())
    errors = {model: error(found) for model, found in alone.groupby("model")}
    assert len(stacked) == 200 and set(errors) == set(model_jobs.FIRST_FIVE)
    assert error(stacked) < 0.2 * errors["ridge_regression"] and error(stacked) < 1.2 * errors["kernel_regression"]
