"""Constant groups, repeated values, storage steps and small panel operators; all rows are made up."""

from __future__ import annotations

import datetime as dt

import numpy as np
from pyspark.sql import functions as F

from panelcast.functions.metrics import r2, safe_corr
from panelcast.operators.explore import distinct_values, modelling_table, standardize
from panelcast.operators.results import calibration_line
from panelcast.operators.stats import exact_quantile
from panelcast.plans import result_jobs
from panelcast.session import scratch_path
from panelcast.sources import files


def constants(spark):
    """Groups of one repeated value each, spread unevenly over partitions."""
    rows = [(g, 0.1 * g + 1 / 3, float(i)) for g in range(60) for i in range(3 + g % 7)]
    return spark.createDataFrame(rows, "g int, y double, p double").repartition(7)


def test_constant_groups(spark):
    df = constants(spark)
    assert {tuple(r)[1:] for r in df.groupBy("g").agg(r2("y", "p"), safe_corr("y", "p")).collect()} == {(0.0, None)}
    fixed = {"target": "t", "horizon": 5, "model": "m", "lower_ci": 0.0, "upper_ci": 1.0}
    lines = df.select(
        F.col("g").cast("string").alias("iso3"), F.col("p").cast("int").alias("year"), F.col("y").alias("y_true"), F.col("p").alias("y_pred"),
        *[F.lit(v).alias(k) for k, v in fixed.items()],
    )
    assert calibration_line(lines).count() == 0
    one = df.where("g = 7").withColumn("k", F.monotonically_increasing_id())
    assert all(abs(r["y"]) < 1e-9 for r in standardize(one.select("k", "y"), ["y"]).collect())


def test_quantile_of_a_column_that_is_mostly_one_value(spark):
    rng = np.random.default_rng(3)
    for n in (1, 2, 400, 401):
        values = np.where(rng.random(n) < 0.9, 5.0, rng.normal(size=n).round(1))
        df = spark.createDataFrame([("a", float(v)) for v in values] + [("a", None)], "g string, v double").repartition(4)
        for q in (0.25, 0.5, 1.0):
            assert np.isclose(exact_quantile(df, ["g"], "v", q).first()["quantile"], np.quantile(values, q))


def test_csv_keeps_white_space_and_line_breaks(spark):
    rows = [(" t ", 1), ("a\nb", 2), ("", 3), (None, 4), ('q"u,o\r\n', 5), ("\\N ", 6)]
    df = spark.createDataFrame(rows, "s string, n int")
    path = scratch_path(spark, "csv-test")
    files.write_csv(df, path)
    assert sorted(map(tuple, files.read_csv(spark, path, df.schema).collect()), key=lambda r: r[1]) == rows


def test_absent_filters_keep_every_row(spark, small_dir):
    assert result_jobs.result_filter_job(spark, small_dir).count() == spark.read.parquet(f"{small_dir}/model_forecasts.parquet").count()


def page(number, value, day):
    body = f'[{{"page":1}},[{{"indicator":{{"id":"x"}},"country":{{"id":"A","value":"Aland"}},"countryiso3code":"AAA","date":"20{number}","value":{value}}}]]'
    return number, "gdp_growth", 1, dt.datetime(2026, 1, day), body


def test_values_to_pick_from(spark):
    df = spark.createDataFrame([("b", 10), ("a", 5), ("B", 20), (None, 5)], "t string, h int")
    rows = [tuple(r) for r in distinct_values({"s": (df, ["t", "h"])}).orderBy("field", "position").collect()]
    assert rows == [("s", "h", "5", 1), ("s", "h", "10", 2), ("s", "h", "20", 3), ("s", "t", "B", 1), ("s", "t", "a", 2), ("s", "t", "b", 3)]


def test_modelling_table(spark):
    names = ["unemployment_rate", "gdp_per_capita", "internet_users", "labor_force_participation"]
    rows = [(n, "AAA", y, float(y - 2000 + i)) for i, n in enumerate(names) for y in (2001, 2003, 2004, 2011)]
    out = modelling_table(spark.createDataFrame(rows, "indicator string, iso3 string, year int, value double"), names).orderBy("year").collect()
    assert [(r["year"], r["decade"], r["unemployment_rate_lag1"], r["gdp_per_capita_lag2"]) for r in out] == [(2004, 2000, 3.0, 2.0), (2011, 2010, 4.0, 4.0)]
    assert np.isclose(out[0]["year_norm"], 0.3) and np.isclose(out[0]["digital_workforce_ratio"], 6 * 7 / 100)
