"""Exact expectations on small hand-built inputs, including odd rows."""

from __future__ import annotations

import datetime as dt
import math

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.functions.metrics import mae, mape, r2, rmse, safe_corr, tolerance_accuracy
from panelcast.operators import explore, results, whatif
from panelcast.operators.observations import assemble_panel, clean_observations
from panelcast.operators.panel import area_window, filled, rolling_mean
from panelcast.operators.stats import exact_quantile, global_positions
from panelcast.plans.panel_jobs import validate_observations

T0 = dt.datetime(2024, 1, 1)
OBS_SCHEMA = "indicator string, country string, iso3 string, year int, value double, loaded_at timestamp_ntz"


def obs_rows(spark, rows):
    return spark.createDataFrame(rows, OBS_SCHEMA)


def series(spark, values, iso3="AAA", indicator="x", start=2000):
    return obs_rows(spark, [(indicator, "A", iso3, start + i, v, T0) for i, v in enumerate(values)])


def test_error_metrics_values(spark):
    df = spark.createDataFrame(list(zip([1.0, 2.0, 3.0, 4.0, 5.0], [1.1, 2.1, 2.9, 4.2, 4.8])), "y double, p double")
    r = df.agg(rmse("y", "p"), mae("y", "p"), r2("y", "p"), mape("y", "p"), tolerance_accuracy("y", "p")).first()
    assert r[0] == pytest.approx(0.148324, abs=1e-6)
    assert r[1] == pytest.approx(0.14)
    assert r[2] == pytest.approx(0.989, abs=1e-9)
    assert r[3] == pytest.approx(5.466667, abs=1e-6)
    # 1.1 - 1.0 is slightly above 0.1 in binary floating point, so that row misses.
    assert r[4] == pytest.approx(80.0)


def test_metric_guards(spark):
    const = spark.createDataFrame([(3.0, 1.0), (3.0, 2.0)], "y double, p double")
    zeros = spark.createDataFrame([(0.0, 1.0), (0.0, 2.0)], "y double, p double")
    assert const.agg(r2("y", "p")).first()[0] == 0.0
    assert zeros.agg(mape("y", "p")).first()[0] == 0.0
    assert const.agg(safe_corr("y", "p")).first()[0] is None


def test_latest_delivery_wins(spark):
    rows = [
        ("x", "A", "AAA", 2000, 1.0, T0),
        ("x", "A", "AAA", 2000, 2.0, T0 + dt.timedelta(days=1)),
        ("x", "A", "AAA", 2000, None, T0 + dt.timedelta(days=1)),
        ("x", "A", "AAA", 2001, float("nan"), T0),
        ("x", "A", None, 2001, 9.0, T0),
    ]
    c = {(r.year): r.value for r in clean_observations(obs_rows(spark, rows)).collect()}
    assert c == {2000: 2.0, 2001: None}


def test_fill_and_rolling(spark):
    df = series(spark, [None, 1.0, None, 4.0, 8.0, None])
    p = assemble_panel(df, ["x"])
    w = area_window()
    out = p.select("year", filled("x", w).alias("f")).orderBy("year").collect()
    assert [r.f for r in out] == [1.0, 1.0, 1.0, 4.0, 8.0, 8.0]
    df2 = series(spark, [1.0, 1.0, 1.0, 4.0, 8.0, 8.0])
    r = assemble_panel(df2, ["x"]).select("year", rolling_mean("x", w, 3).alias("m")).orderBy("year").collect()
    got = [x.m for x in r]
    assert got[0] is None
    assert got[1:] == pytest.approx([1.0, 1.0, 2.0, 13 / 3, 20 / 3])


def test_validate_checks(spark):
    rows = [
        ("x", "A", "AAA", 2020, 1.0, T0), ("x", "A", "AAA", 2020, 1.0, T0),
        ("x", "A", "AAA", 2021, 1.0, T0), ("x", "A", "AAA", 2021, 2.0, T0),
        ("x", "A", None, 2022, 1.0, T0), ("x", "A", "AAA", None, 1.0, T0),
    ]
    got = {r.check: (r.violations, r.examples) for r in validate_observations(obs_rows(spark, rows)).collect()}
    assert got["null_iso3"] == (1, [])
    assert got["null_year"] == (1, [])
    assert got["repeated_key"] == (1, ["x|AAA|2021"])
    assert got["no_numeric"] == (0, [])


def _frame(spark, n, **cols):
    names = list(cols)
    rows = [("AAA", 2024, *[cols[c] for c in names])]
    return spark.createDataFrame(rows, "iso3 string, year int, " + ", ".join(f"{c} double" for c in names))


def test_trend_presets(spark):
    start = _frame(spark, 1, internet_users=70.0, rd_spend_pct_gdp=2.0, gdp_per_capita=30000.0,
                   services_employment_share=60.0, indicator1=5.0)
    out = whatif.project_scenarios(start, ["baseline", "rapid_ai", "remote_work_expansion"], 5)
    rows = {(r.scenario, r.year): r for r in out.collect()}
    assert [rows[("rapid_ai", 2025 + i)].internet_users for i in range(5)] == pytest.approx([70, 80.5, 91, 100, 100])
    assert [rows[("rapid_ai", 2025 + i)].rd_spend_pct_gdp for i in range(5)] == pytest.approx([2, 2.05, 2.1, 2.15, 2.2])
    assert [rows[("remote_work_expansion", 2025 + i)].internet_users for i in range(3)] == pytest.approx([70, 70.8, 71.6])
    assert [rows[("remote_work_expansion", 2025 + i)].services_employment_share for i in range(3)] == pytest.approx(
        [60, 60.15, 60.3])
    assert all(rows[("baseline", 2025 + i)].gdp_per_capita == 30000.0 for i in range(5))
    assert all(rows[(s, y)].indicator1 == 5.0 for (s, y) in rows)


def test_recession_and_null_cap(spark):
    start = _frame(spark, 1, unemployment_rate=5.0, gdp_per_capita=1000.0, internet_users=None, gdp_growth=None)
    out = whatif.project_scenarios(start, ["recession_shock", "rapid_ai"], 8).orderBy("year")
    rec = [r for r in out.collect() if r.scenario == "recession_shock"]
    assert [r.unemployment_rate for r in rec] == pytest.approx([9, 9, 6.6, 6.2, 5.8, 5.4, 5, 5])
    assert [r.gdp_per_capita for r in rec] == pytest.approx([920, 920, 1003, 1006, 1009, 1012, 1015, 1000])
    assert [r.gdp_growth for r in rec][:3] == [-5.0, -5.0, None]
    ai = [r for r in out.collect() if r.scenario == "rapid_ai"]
    assert all(r.internet_users is None for r in ai)


def test_unknown_scenario_rejected(spark):
    with pytest.raises(ValueError):
        whatif.project_scenarios(_frame(spark, 1, x=1.0), ["no_such_preset"], 3)


def test_exact_quantile_matches_numpy(spark):
    rng = np.random.default_rng(7)
    vals = rng.normal(size=501).round(3)
    df = spark.createDataFrame([("g", float(v)) for v in vals] + [("h", 1.0), ("h", 2.0)], "g string, v double")
    got = {r.g: r.q for r in exact_quantile(df, ["g"], "v", 0.5, "q").collect()}
    assert got["g"] == pytest.approx(float(np.median(vals)))
    assert got["h"] == pytest.approx(1.5)
    q25 = exact_quantile(df.where("g = 'g'"), ["g"], "v", 0.25, "q").first().q
    assert q25 == pytest.approx(float(np.quantile(vals, 0.25)))


def test_global_positions_are_dense(spark):
    df = spark.range(0, 1000).select((F.col("id") % 37).alias("k"), F.col("id"))
    out = global_positions(df.repartition(7), [F.asc("k"), F.desc("id")], "pos").orderBy("pos").collect()
    assert [r.pos for r in out] == list(range(1, 1001))
    keys = [(r.k, -r.id) for r in out]
    assert keys == sorted(keys)


def test_random_holdout_is_stable(spark):
    df = spark.range(0, 20000).select(F.lit("AAA").alias("iso3"), F.col("id").cast("int").alias("year"))
    a = explore.random_holdout(df).orderBy("year").collect()
    b = explore.random_holdout(df.repartition(5).orderBy(F.desc("year"))).orderBy("year").collect()
    assert a == b
    share = sum(r.split == "test" for r in a) / len(a)
    assert abs(share - 0.2) < 0.01


def test_residual_histogram_edges(spark):
    rows = [("AAA", 2000, "t", 5, float(y), 0.0, None, None, "m") for y in range(31)]
    rows.append(("BBB", 2000, "u", 5, 1.0, 0.0, None, None, "m"))
    df = spark.createDataFrame(rows, ", ".join(f"{c} {t}" for c, t in zip(
        results.FORECAST_COLUMNS, ["string", "int", "string", "int", "double", "double", "double", "double", "string"])))
    h = {(r.target, r.bin): r["count"] for r in results.residual_histogram(df, 30).collect()}
    assert h[("t", 30)] == 2
    assert sum(v for (t, _), v in h.items() if t == "t") == 31
    assert h == {**{k: v for k, v in h.items() if k[0] == "t"}, ("u", 1): 1}


def test_correlation_pairwise_complete(spark):
    p = spark.createDataFrame(
        [("A", 1, 1.0, 2.0, 5.0), ("A", 2, 2.0, 4.1, 5.0), ("A", 3, 3.0, None, 5.0), ("A", 4, 4.0, 7.9, 5.0)],
        "iso3 string, year int, a double, b double, c double")
    got = {(r.indicator_a, r.indicator_b): (r.n, r.correlation) for r in explore.correlation_matrix(p, ["a", "b", "c"]).collect()}
    xs, ys = np.array([1.0, 2, 4]), np.array([2.0, 4.1, 7.9])
    assert got[("a", "b")][0] == 3
    assert got[("a", "b")][1] == pytest.approx(float(np.corrcoef(xs, ys)[0, 1]))
    assert got[("b", "a")] == got[("a", "b")]
    assert got[("a", "a")] == (4, 1.0)
    assert got[("a", "c")][1] is None and got[("c", "c")][1] is None
    assert math.isclose(len(got), 9)
