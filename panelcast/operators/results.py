"""Queries over stored backtest metrics and stored forecasts.

Stored forecasts can repeat rows; the scoring queries count each distinct row
once, while the serving queries (filters and extracts) keep repeats.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.functions.metrics import is_constant, mae, mape, r2, rmse, safe_corr, tolerance_accuracy
from panelcast.operators.stats import global_positions

Z95 = 1.959963984540054  # two-sided 95 percent normal quantile

FORECAST_COLUMNS = ("iso3", "year", "target", "horizon", "y_true", "y_pred", "lower_ci", "upper_ci", "model")


def distinct_forecasts(forecasts: DataFrame) -> DataFrame:
    return forecasts.select(*FORECAST_COLUMNS).distinct()


def scored(forecasts: DataFrame) -> DataFrame:
    return distinct_forecasts(forecasts).where(F.col("y_true").isNotNull() & F.col("y_pred").isNotNull())


def error_metrics(forecasts: DataFrame, by: Sequence[str] = ("target", "horizon", "model")) -> DataFrame:
    return scored(forecasts).groupBy(*by).agg(
        F.count(F.lit(1)).alias("n_test"),
        rmse("y_true", "y_pred").alias("rmse"),
        mae("y_true", "y_pred").alias("mae"),
        r2("y_true", "y_pred").alias("r2"),
        mape("y_true", "y_pred").alias("mape"),
        tolerance_accuracy("y_true", "y_pred", 0.1).alias("accuracy_pct"),
    )


def prediction_intervals(forecasts: DataFrame, z: float = Z95) -> DataFrame:
    """Normal intervals from the population spread of residuals per (target, horizon, model)."""
    rows = distinct_forecasts(forecasts)
    sigma = (
        rows.where(F.col("y_true").isNotNull() & F.col("y_pred").isNotNull())
        .groupBy("target", "horizon", "model")
        .agg(F.stddev_pop(F.col("y_true") - F.col("y_pred")).alias("sigma"))
    )
    margin = F.lit(z) * F.col("sigma")
    return rows.join(sigma, ["target", "horizon", "model"], "left").select(
        "iso3", "year", "target", "horizon", "model", "y_pred",
        (F.col("y_pred") - margin).alias("lower"),
        (F.col("y_pred") + margin).alias("upper"),
        F.when(F.col("y_pred").isNotNull(), F.lit(2.0) * margin).alias("ci_width"),
    )


def forecast_summary(forecasts: DataFrame) -> DataFrame:
    return distinct_forecasts(forecasts).groupBy("target", "horizon", "model").agg(
        F.count(F.lit(1)).alias("rows"),
        F.avg("y_pred").alias("mean_pred"),
        F.avg("y_true").alias("mean_true"),
    )


def residual_histogram(forecasts: DataFrame, bins: int = 30) -> DataFrame:
    """Equal-width residual bins per (target, horizon); the maximum lands in the last bin."""
    res = scored(forecasts).select("target", "horizon", (F.col("y_true") - F.col("y_pred")).alias("r"))
    bounds = res.groupBy("target", "horizon").agg(F.min("r").alias("a"), F.max("r").alias("b"))
    j = res.join(bounds, ["target", "horizon"])
    w = (F.col("b") - F.col("a")) / F.lit(bins)
    k0 = F.floor(F.try_divide(F.col("r") - F.col("a"), w)).cast("int") + 1

    def edge(k):
        return F.col("a") + (k - 1) * w

    # Correct a floor that lands one bin off at an exact edge, then clamp.
    k1 = F.when(F.col("r") < edge(F.col("_k0")), F.col("_k0") - 1).when(
        F.col("r") >= edge(F.col("_k0") + 1), F.col("_k0") + 1
    ).otherwise(F.col("_k0"))
    binned = j.select("target", "horizon", "a", "b", "r", F.when(F.col("a") == F.col("b"), 1).otherwise(k0).alias("_k0"))
    binned = binned.select(
        "target", "horizon", "a", "b",
        F.when(F.col("a") == F.col("b"), 1).otherwise(F.least(F.lit(bins), F.greatest(F.lit(1), k1))).alias("bin"),
    )
    counts = binned.groupBy("target", "horizon", "bin", "a", "b").agg(F.count(F.lit(1)).alias("count"))
    return counts.select(
        "target", "horizon", "bin",
        (F.col("a") + (F.col("bin") - 1) * w).alias("lower_edge"),
        (F.col("a") + F.col("bin") * w).alias("upper_edge"),
        "count",
    )


def calibration_line(forecasts: DataFrame) -> DataFrame:
    """Least-squares line of prediction on actual per (area, target, horizon)."""
    g = scored(forecasts).groupBy("iso3", "target", "horizon").agg(
        F.count(F.lit(1)).alias("n"),
        F.var_pop("y_true").alias("_vx"),
        F.covar_pop("y_true", "y_pred").alias("_cxy"),
        F.avg("y_true").alias("_mx"),
        F.avg("y_pred").alias("_my"),
        safe_corr("y_true", "y_pred").alias("_corr"),
        is_constant("y_true").alias("_constant"),
    )
    slope = F.col("_cxy") / F.col("_vx")
    return g.where((F.col("n") >= 2) & ~F.col("_constant")).select(
        "iso3", "target", "horizon", "n",
        slope.alias("slope"),
        (F.col("_my") - slope * F.col("_mx")).alias("intercept"),
        (F.col("_corr") * F.col("_corr")).alias("r2"),
    )


def leaderboard_macro_average(metrics: DataFrame) -> DataFrame:
    per_model = metrics.groupBy("target", "horizon", "model").agg(
        F.avg("rmse").alias("rmse_mean"), F.stddev_samp("rmse").alias("rmse_std"),
        F.avg("mae").alias("mae_mean"), F.stddev_samp("mae").alias("mae_std"),
    )
    return per_model.groupBy("target", "horizon").agg(
        F.count(F.lit(1)).alias("models"),
        F.avg("rmse_mean").alias("rmse_mean"), F.avg("rmse_std").alias("rmse_std"),
        F.avg("mae_mean").alias("mae_mean"), F.avg("mae_std").alias("mae_std"),
    )


def compare_models(metrics: DataFrame) -> DataFrame:
    """Five leaderboards in one grouping-sets aggregation (one shuffle)."""
    sets = [["model"], ["horizon"], ["horizon", "model"], ["target", "horizon", "model"], []]
    agg = metrics.groupingSets(sets, "target", "horizon", "model").agg(
        F.grouping_id("target", "horizon", "model").alias("_gid"),
        F.count(F.lit(1)).alias("runs"),
        F.avg("rmse").alias("rmse_mean"), F.stddev_samp("rmse").alias("rmse_std"),
        F.avg("mae").alias("mae_mean"), F.stddev_samp("mae").alias("mae_std"),
    )
    level = (
        F.when(F.col("_gid") == 6, "model").when(F.col("_gid") == 5, "horizon")
        .when(F.col("_gid") == 4, "horizon_model").when(F.col("_gid") == 0, "target_horizon_model")
        .otherwise("all")
    )
    return agg.select(level.alias("level"), "target", "horizon", "model", "runs",
                      "rmse_mean", "rmse_std", "mae_mean", "mae_std")


def best_model_by_mean(metrics: DataFrame) -> DataFrame:
    """Lowest mean RMSE per (target, horizon) and overall; ties to the smaller name."""
    per = metrics.groupBy("target", "horizon", "model").agg(F.avg("rmse").alias("mean_rmse")).where(
        F.col("mean_rmse").isNotNull()
    )
    best = per.groupBy("target", "horizon").agg(F.min(F.struct("mean_rmse", "model")).alias("b"))
    overall_means = metrics.groupBy("model").agg(F.avg("rmse").alias("mean_rmse")).where(F.col("mean_rmse").isNotNull())
    overall = overall_means.agg(F.min(F.struct("mean_rmse", "model")).alias("b")).where(F.col("b").isNotNull())
    return best.select("target", "horizon", F.col("b.model").alias("model"), F.col("b.mean_rmse").alias("mean_rmse")).unionByName(
        overall.select(F.lit(None).cast("string").alias("target"), F.lit(None).cast("int").alias("horizon"),
                       F.col("b.model").alias("model"), F.col("b.mean_rmse").alias("mean_rmse"))
    )


def best_single_run(metrics: DataFrame) -> DataFrame:
    key = F.struct("rmse", "model", "train_end_year", "test_year", "mae")
    best = metrics.where(F.col("rmse").isNotNull()).groupBy("target", "horizon").agg(F.min(key).alias("b"))
    return best.select("target", "horizon", "b.model", "b.train_end_year", "b.test_year", "b.rmse", "b.mae")


def result_filter(
    forecasts: DataFrame,
    iso3s: Sequence[str] | None = None,
    targets: Sequence[str] | None = None,
    horizons: Sequence[int] | None = None,
    models: Sequence[str] | None = None,
) -> DataFrame:
    """AND of whichever IN-lists are supplied; repeats kept."""
    out = forecasts.select(*FORECAST_COLUMNS)
    for col, values in (("iso3", iso3s), ("target", targets), ("horizon", horizons), ("model", models)):
        if values is not None:
            out = out.where(F.col(col).isin(list(values)))
    return out


def ordered_forecast_extract(forecasts: DataFrame) -> DataFrame:
    order = [
        F.asc("iso3"), F.asc("target"), F.asc("horizon"), F.desc("year"), F.desc_nulls_last("y_pred"),
        F.asc("model"), F.asc("y_true"), F.asc("lower_ci"), F.asc("upper_ci"),
    ]
    return global_positions(forecasts.select(*FORECAST_COLUMNS), order, "position")


def origin_rows(forecasts: DataFrame, clean_obs: DataFrame) -> DataFrame:
    """Per (area, target, horizon), the latest-origin forecast and the target's observed value then."""
    rows = distinct_forecasts(forecasts)
    order = F.struct(F.col("year"), F.col("y_pred").isNotNull(), F.col("y_pred"))
    origin = rows.groupBy("iso3", "target", "horizon").agg(
        F.max_by(F.struct("year", "y_pred"), order).alias("o")
    ).select("iso3", "target", "horizon", F.col("o.year").alias("year"), F.col("o.y_pred").alias("y_pred"))
    current = clean_obs.select(F.col("indicator").alias("target"), "iso3", "year", F.col("value").alias("current"))
    return origin.join(current, ["target", "iso3", "year"], "left")


def top_movers(forecasts: DataFrame, clean_obs: DataFrame, k: int = 5) -> DataFrame:
    o = origin_rows(forecasts, clean_obs).select(
        "target", "horizon", "iso3", "current", F.col("y_pred").alias("predicted"),
        F.try_divide(F.lit(100.0) * (F.col("y_pred") - F.col("current")), F.col("current")).alias("change_pct"),
    )
    parts = []
    for direction, key, filt in (
        ("up", F.desc("change_pct"), F.col("change_pct").isNotNull()),
        ("down", F.asc("change_pct"), F.col("change_pct").isNotNull()),
        ("level", F.desc("predicted"), F.col("predicted").isNotNull()),
    ):
        w = Window.partitionBy("target", "horizon").orderBy(key, F.asc("iso3"))
        parts.append(
            o.where(filt).select("target", "horizon", F.lit(direction).alias("direction"),
                                 F.row_number().over(w).alias("rank"), "iso3", "current", "predicted", "change_pct")
            .where(F.col("rank") <= k)
        )
    return parts[0].unionByName(parts[1]).unionByName(parts[2])


def horizon_extrapolation(forecasts: DataFrame, clean_obs: DataFrame, base_horizon: int = 5,
                          horizons: Sequence[int] = (10, 20)) -> DataFrame:
    o = origin_rows(forecasts, clean_obs).where(F.col("horizon") == base_horizon)
    o = o.select("iso3", "target", "current", "y_pred", F.explode(F.array(*[F.lit(h) for h in horizons])).alias("horizon"))
    value = F.col("current") + (F.col("y_pred") - F.col("current")) * F.col("horizon") / F.lit(float(base_horizon))
    o = o.select("iso3", "target", "horizon", "current", value.alias("value"))
    return o.select("iso3", "target", "horizon", "current", "value",
                    F.try_divide(F.lit(100.0) * (F.col("value") - F.col("current")), F.col("current")).alias("change_pct"))
