"""Revision history, forecast verification, splits, leakage, user scenarios and side files on small built inputs."""

from __future__ import annotations

import datetime as dt
import math
import random

import pytest

from panelcast.catalog import HORIZONS
from panelcast.operators import backtest, whatif
from panelcast.operators.history import forecast_verification, observation_history, realtime_backtest
from panelcast.operators.observations import clean_observations
from panelcast.session import scratch_path
from panelcast.sources.files import write_csv
from panelcast.sources.side_files import load_side_files

OBS = "indicator string, country string, iso3 string, year int, value double, loaded_at timestamp_ntz"


def test_history_replays_deliveries_in_any_order(spark):
    rng = random.Random(4)
    days = [dt.datetime(2024, 1, 1 + d) for d in range(12)]
    rows = [(f"m{rng.randint(0, 2)}", "A", rng.choice(["AAA", "BBB", None]), 2000, rng.choice([1.0, 2.0, None, math.nan]), rng.choice(days)) for _ in range(300)]
    rows += rows[:40]
    expected = []
    usable = [(r[0], r[2], r[5], None if r[4] is None or math.isnan(r[4]) else r[4]) for r in rows if r[2]]
    for key in {r[:2] for r in usable}:
        versions = []
        for day in days:
            values = [v for *k, d, v in usable if tuple(k) == key and d == day]
            if values:
                value = max((v for v in values if v is not None), default=None)
                if not versions or versions[-1][0] != value:
                    versions.append((value, day))
        for i, (value, start) in enumerate(versions):
            before = versions[i - 1][0] if i else None
            end = versions[i + 1][1] if i + 1 < len(versions) else None
            expected.append((*key, 2000, i + 1, value, start, end, None if value is None or before is None else value - before))
    rng.shuffle(rows)
    obs = spark.createDataFrame(rows, OBS)
    history = observation_history(obs)
    assert sorted(map(tuple, history.collect()), key=str) == sorted(expected, key=str)
    current = history.where("valid_to IS NULL").select("indicator", "iso3", "year", "value")
    assert sorted(current.collect(), key=str) == sorted(clean_observations(obs).select(*current.columns).collect(), key=str)


def test_verification_counts_only_known_outcomes(spark):
    day = dt.datetime(2024, 1, 1)
    obs = spark.createDataFrame([("t", "A", "AAA", y, v, day) for y, v in ((2000, 10.0), (2005, 14.0), (2001, None), (2006, 9.0), (2002, 5.0), (2007, 5.0))], OBS)
    row = lambda year, pred, low, model="m": ("AAA", year, "t", 5, 0.0, pred, low, 20.0, model)
    rows = [row(2000, 13.0, 1.0), row(2000, 13.0, 1.0), row(2001, 9.0, 1.0), row(2003, 1.0, 1.0), row(2002, 5.0, None), row(2002, 5.0, 1.0, "flat"), row(2003, math.nan, 1.0, "none")]
    forecasts = spark.createDataFrame(rows, "iso3 string, year int, target string, horizon int, y_true double, y_pred double, lower_ci double, upper_ci double, model string")
    got = {r["model"]: tuple(r)[3:] for r in forecast_verification(forecasts, obs).collect()}
    assert got["m"] == pytest.approx((4, 2, math.sqrt(0.5), math.sqrt(8.0), 0.75, 0.5))
    assert got["flat"] == (1, 1, 0.0, 0.0, None, 1.0)
    assert got["none"] == (1, 0, None, None, None, None)


@pytest.mark.parametrize("horizon", HORIZONS)
def test_splits_for_every_number_of_years(spark, horizon):
    for n in range(1, 13):
        rows = spark.createDataFrame([("t", horizon, f"A{a}", 2000 + 2 * y) for y in range(n) for a in range(y % 3 + 2)], "target string, horizon int, iso3 string, year int")
        counts = [y % 3 + 2 for y in range(n)]
        if n < 2:
            expected = []
        elif n <= 3 or (horizon == 20 and n <= 5):
            k = int(0.6 * n)
            expected = [(1, "holdout", 1998 + 2 * k, 2000 + 2 * k, 1998 + 2 * n, sum(counts[:k]), sum(counts[k:]))]
        else:
            expected = [(i - 2, "rolling", 1998 + 2 * i, 2000 + 2 * i, 2000 + 2 * i, sum(counts[:i]), counts[i]) for i in range(3, n)][:8]
        got = backtest.backtest_splits(rows).orderBy("split").collect()
        assert [tuple(r)[2:] for r in got] == [(*e, e[5] >= 10) for e in expected]


def test_leakage_equals_a_row_by_row_count(spark):
    rng = random.Random(9)
    areas = [f"A{i:02d}" for i in range(14)]
    first = {a: 2000 + rng.randint(0, 4) for a in areas}
    years = {a: sorted(rng.sample(range(2000, 2016), 13)) for a in areas}
    day = dt.datetime(2024, 1, 1)
    obs = clean_observations(spark.createDataFrame(
        [("unemployment_rate", "A", a, y, float(y) if y >= first[a] else None, day) for a in areas for y in years[a]], OBS))
    panel = spark.createDataFrame([(a, y, float(y), *[None] * 7) for a in areas for y in years[a]],
                                  "iso3 string, year int, " + ", ".join(f"{t} double" for t in backtest.TARGETS))
    rows = [(a, y, years[a][i + 5]) for a in areas for i, y in enumerate(years[a]) if i + 5 < len(years[a])]
    known = {a: min((y for y in years[a] if y >= first[a]), default=9999) for a in areas}
    distinct = sorted({y for _, y, _ in rows})
    expected = set()
    for fold, (end, test) in enumerate(zip(distinct[2:], distinct[3:]), 1):
        train = [(label > test, known[a] > y) for a, y, label in rows if y <= end]
        if fold <= 8 and len(train) >= 10:
            clean = sum(not late and not early for late, early in train)
            expected.add((fold, test, len(train), sum(x for x, _ in train), sum(x for _, x in train), clean, clean >= 10))
    got = backtest.leakage_audit(panel, obs).where("horizon = 5").collect()
    assert {tuple(r)[2:] for r in got} == expected and len(expected) == 8


def test_later_rules_build_on_earlier_ones(spark):
    panel = spark.createDataFrame([("AAA", 2019, 50.0, 7.0), ("AAA", 2020, math.nan, None), ("BBB", 2020, None, 3.0)], "iso3 string, year int, a double, b double")
    rules = [whatif.scale("a", 0.5, cap=90), whatif.add("a", -10.0), whatif.add("b", -2.0, floor=4), whatif.add("absent", 1.0)]
    got = {(r["iso3"], r["year"]): (r["a"], r["b"]) for r in whatif.project_rules(panel, rules, 3).collect()}
    assert got == {("AAA", 2021): (50.0, 7.0), ("AAA", 2022): (65.0, 5.0), ("AAA", 2023): (70.0, 4.0),
                   ("BBB", 2021): (None, 4.0), ("BBB", 2022): (None, 4.0), ("BBB", 2023): (None, 4.0)}
    with pytest.raises(ValueError, match="double"):
        whatif.project_rules(panel, [whatif.Rule("absent", "double", 1.0)])


def test_side_files_are_read_by_their_header(spark, caplog):
    folder = scratch_path(spark, "side")
    rows = [(' Côte, "d\nIvoire" ', "CIV", 2020, 1.5, None), ("B", None, None, None, 2.0), ("B", None, None, None, 2.0)]
    table = spark.createDataFrame(rows, "country string, iso3 string, year int, x double, y double")
    write_csv(table.select("y", "year", "x", "iso3", "country"), f"{folder}/turned")
    write_csv(table.drop("iso3"), f"{folder}/keyless")
    got = load_side_files(spark, folder, ["turned", "keyless", "missing"]).collect()
    expected = [("turned", *r[:3], m, v) for r in rows for m, v in (("x", r[3]), ("y", r[4]))]
    assert sorted(map(tuple, got), key=str) == sorted(expected, key=str)
    assert "keyless passed over: no column iso3" in caplog.text and "missing passed over: there is no such file" in caplog.text
    assert load_side_files(spark, folder, ["missing"]).count() == 0


def test_real_time_forecasts_use_only_what_was_delivered(spark):
    early, late = dt.datetime(2009, 6, 1), dt.datetime(2020, 1, 1)
    rows = [("gdp_per_capita", "A", "AAA", y, 10.0, early) for y in range(2003, 2009)] + [("gdp_per_capita", "A", "AAA", 2008, 14.0, late), ("gdp_per_capita", "A", "AAA", 2015, 16.0, late)]
    found = realtime_backtest(spark.createDataFrame(rows, OBS), 2005, 2012).collect()
    got = {r["method"]: (r["horizon"], r["cutoff_year"], r["areas"], r["rmse"], r["hindsight_rmse"]) for r in found}
    assert got == {"naive": (5, 2010, 1, 6.0, 2.0), "drift": (5, 2010, 1, 6.0, pytest.approx(3.6)), "moving_average": (5, 2010, 1, 6.0, pytest.approx(5.2))}
