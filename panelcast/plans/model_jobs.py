"""Jobs that backtest pooled regressors per target, horizon and fold."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.catalog import HORIZONS, TARGETS
from panelcast.functions.metrics import r2, rmse
from panelcast.operators import backtest, regression
from panelcast.operators.explore import random_holdout
from panelcast.session import checkpoint_root, scratch_path
from panelcast.operators.panel import feature_columns
from panelcast.plans import inputs
from panelcast.plans.split_learners import KERNEL_FEATURES, learner_predictions, split_predictions
from panelcast.sources.files import written

OUT_COLUMNS = ("target", "horizon", "fold", "iso3", "year", "label", "prediction")
SPLITS = "target string, horizon int, split int, train_end_year int, test_year int, test_end_year int"
#: More than any year of a panel.
EARLIER = 1_000_000
BASE_LINEAR = ("linear_regression", "ridge_regression", "lasso_regression", "elastic_net_regression")
FIRST_FIVE = (*BASE_LINEAR, "kernel_regression")
#: Groups of years that the stack's inner fits leave out in turn.
STACK_GROUPS = 3


def fold_design(spark: SparkSession, data_dir: str, features: Sequence[str] | None = None):
    """Feature panel with labels, the usable folds and the test rows of each fold.

    The labelled panel is stored once, since every fit reads it; ``features``
    limits the columns that it holds.
    """
    checkpoint_root(spark)
    fp = inputs.feature_panel(spark, data_dir)
    feats = [c for c in feature_columns() if c in fp.columns] if features is None else list(features)
    lp, specs = regression.labelled_panel(fp, feats, TARGETS, HORIZONS)
    lp = written(lp, scratch_path(spark, "labelled-panel"))
    keys = _keys_from_labels(lp, specs)
    folds = backtest.rolling_origin_folds(keys)
    usable = backtest.fold_assignment(keys, folds).select("target", "horizon", "fold").distinct()
    folds = folds.join(usable, ["target", "horizon", "fold"], "left_semi").checkpoint(eager=True)
    return lp, specs, feats, folds, regression.fold_test_rows(lp, specs, folds)


def _keys_from_labels(lp: DataFrame, specs) -> DataFrame:
    return regression.labelled_rows(lp, specs).select("iso3", "year", "target", "horizon", "label")


def fitted_coefficients(spark: SparkSession, lp, specs, p: int, folds: DataFrame, model: str) -> DataFrame:
    return regression.exact_fold_coefficients(lp, specs, p, folds, [model])[model]


def linear_model_backtest(spark: SparkSession, data_dir: str, model: str) -> DataFrame:
    lp, specs, feats, folds, _ = fold_design(spark, data_dir)
    coefs = fitted_coefficients(spark, lp, specs, len(feats), folds, model)
    return regression.fold_predictions(lp, specs, folds, coefs).select(*OUT_COLUMNS)


def linear_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Minimum-norm least squares per target, horizon and fold, scored on test rows."""
    return linear_model_backtest(spark, data_dir, "linear_regression")


def ridge_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 1.0, unscaled features) per target, horizon and fold."""
    return linear_model_backtest(spark, data_dir, "ridge_regression")


def lasso_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Lasso (penalty 0.1) per target, horizon and fold."""
    return linear_model_backtest(spark, data_dir, "lasso_regression")


def elastic_net_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Elastic net (strength 0.1, L1 share 0.5) per target, horizon and fold."""
    return linear_model_backtest(spark, data_dir, "elastic_net_regression")


def learner_backtest(spark: SparkSession, data_dir: str, models: Sequence[str]) -> DataFrame:
    """Test predictions of tree learners or networks on every fold."""
    lp, specs, feats, folds, _ = fold_design(spark, data_dir)
    splits = folds.withColumnRenamed("fold", "split").withColumn("test_end_year", F.col("test_year"))
    found = learner_predictions(spark, lp, specs, len(feats), splits, models)
    return found.withColumnRenamed("split", "fold").select("model", *OUT_COLUMNS)


def tree_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """One regression tree (depth <= 10) per target, horizon and fold, scored on test rows."""
    return learner_backtest(spark, data_dir, ["tree_regression"]).drop("model")


def forest_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Random forest of 100 depth-10 trees per target, horizon and fold."""
    return learner_backtest(spark, data_dir, ["forest_regression"]).drop("model")


def boosted_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gradient-boosted trees (100 rounds, rate 0.1, depth 5) per target, horizon and fold."""
    return learner_backtest(spark, data_dir, ["boosted_regression"]).drop("model")


def subsampled_boosting_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Boosted trees with 0.8 row and column sampling, two presets, per target, horizon and fold."""
    return learner_backtest(spark, data_dir, ["subsampled_boosting_1", "subsampled_boosting_2"])


def baseline_backtest_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """ETS and ARIMA baselines per area, scored h steps ahead on every fold's test rows."""
    from panelcast.operators.baselines_backtest import baseline_backtest

    lp, specs, _, folds, test = fold_design(spark, data_dir, TARGETS[:1])
    test_rows = test.select("target", "horizon", "fold", "iso3", "year", "label")
    return baseline_backtest(inputs.clean_obs(spark, data_dir), test_rows, folds)


def kernel_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RBF-kernel regression per target, horizon and fold: ridge on random Fourier features."""
    lp, specs, feats, folds, _ = fold_design(spark, data_dir)
    # Cheaper to derive again for the test rows than to store.
    z = regression.random_fourier_features(lp, len(feats))
    coefs = fitted_coefficients(spark, z, specs, 200, folds, "ridge_regression")
    return regression.fold_predictions(z, specs, folds, coefs).select(*OUT_COLUMNS)


def five_predictions(
    lp: DataFrame, specs: list[tuple[str, int]], p: int, rows: DataFrame | None, folds: DataFrame, groups: int | None = None,
) -> DataFrame:
    """Predictions of the first five pooled regressors (four linear, one kernel), one row per model.

    ``rows`` (target, horizon, fold, iso3, year, label; None: the test rows of
    ``folds``) are predicted by their fold's fit.  With ``groups`` each row also names a ``group`` and is predicted
    by the fit that left out that group of years.
    """
    key = ["target", "horizon", "fold", *(["group"] if groups else [])]
    kernel = regression.random_fourier_features(lp, p, KERNEL_FEATURES)
    parts = []
    for design, width, models in ((lp, p, BASE_LINEAR), (kernel, KERNEL_FEATURES, ("ridge_regression",))):
        tables = regression.exact_fold_coefficients(design, specs, width, folds, models, groups)
        coefs = regression.one_table(tables if design is lp else {"kernel_regression": tables["ridge_regression"]})
        if rows is None:
            found = regression.fold_predictions(design, specs, folds, coefs, key)
        else:
            found = regression.predict(rows.join(design.select("iso3", "year", "x"), ["iso3", "year"]), coefs, key)
        parts.append(found.select(*OUT_COLUMNS, *key[3:], "model"))
    return reduce(DataFrame.unionByName, parts)


def voting_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean prediction of the first five pooled regressors per target, horizon and fold."""
    lp, specs, feats, folds, _ = fold_design(spark, data_dir)
    preds = five_predictions(lp, specs, len(feats), None, folds)
    return preds.groupBy("target", "horizon", "fold", "iso3", "year").agg(
        F.first("label").alias("label"), F.avg("prediction").alias("prediction"),
        F.count(F.lit(1)).cast("int").alias("members"),
    )


def holdout_comparison_job(
    spark: SparkSession, data_dir: str, targets: Sequence[str] = TARGETS, horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Train and test RMSE and R squared of every regressor on the seeded 80/20 split, ranked by test RMSE.

    One row per target, horizon and model; ``targets`` and ``horizons`` narrow it on request.
    """
    checkpoint_root(spark)
    panel = inputs.feature_panel(spark, data_dir)
    feats = [c for c in feature_columns() if c in panel.columns]
    lp, specs = regression.labelled_panel(panel, feats, targets, horizons)
    side = random_holdout(lp.select("iso3", "year"))
    lp = lp.join(side, ["iso3", "year"]).checkpoint(eager=True)
    # Training rows stand a second time before year 0, so that one split trains on them and tests on all rows.
    early = lp.where("split = 'train'").withColumn("year", F.col("year") - EARLIER)
    whole = spark.createDataFrame([(t, h, 1, 0, 1, EARLIER) for t, h in specs], SPLITS)
    found = split_predictions(spark, early.unionByName(lp).drop("split").checkpoint(eager=True), specs, len(feats), whole)
    scores = found.drop("split").join(side, ["iso3", "year"]).groupBy("target", "horizon", "model").pivot("split", ["train", "test"]).agg(
        rmse("label", "prediction").alias("rmse"), r2("label", "prediction").alias("r2"))
    rank = Window.partitionBy("target", "horizon").orderBy(F.asc_nulls_last("test_rmse"), "model")
    return scores.select("target", "horizon", "model", "train_rmse", "train_r2", "test_rmse", "test_r2", F.row_number().over(rank).alias("rank"))


def score_latest_job(
    spark: SparkSession, data_dir: str, model_path: str | None = None, targets: Sequence[str] = TARGETS, horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Predict every target ``horizon`` years after the latest panel year of each area with a saved model.

    A scaler and a ridge regression per target and horizon are fitted on all
    labelled rows, saved as one table, read back and applied.
    """
    checkpoint_root(spark)
    panel = inputs.feature_panel(spark, data_dir)
    feats = [c for c in feature_columns() if c in panel.columns]
    lp, specs = regression.labelled_panel(panel, feats, targets, horizons)
    lp = lp.checkpoint(eager=True)
    path = model_path or scratch_path(spark, "score-latest-model")
    save_scaled_ridge(lp, specs, feats, path)
    latest = lp.join(F.broadcast(lp.agg(F.max("year").alias("year"))), "year", "left_semi").select("iso3", "year", "x")
    return apply_scaled_ridge(latest, spark.read.parquet(path)).withColumn("model_path", F.lit(path))


def save_scaled_ridge(lp: DataFrame, specs: list[tuple[str, int]], feats: Sequence[str], path: str) -> None:
    """Write one row per target and horizon: the features' names, means and spreads, and the ridge fit on them."""
    spark, p = lp.sparkSession, len(feats)
    mean, spread = regression.feature_moments(lp, p)
    listed = lambda values: F.array(*[F.lit(float(v)) for v in values])
    scaled = lp.withColumn("x", F.zip_with(F.zip_with("x", listed(mean), lambda a, b: a - b), listed(spread), lambda a, b: a / b))
    whole = spark.createDataFrame([(t, h, 1, EARLIER) for t, h in specs], "target string, horizon int, fold int, train_end_year int")
    fitted = regression.exact_fold_coefficients(scaled, specs, p, whole, ["ridge_regression"])["ridge_regression"]
    names = F.array(*map(F.lit, feats))
    fitted.drop("fold").select("*", names.alias("features"), listed(mean).alias("mean"), listed(spread).alias("spread")).coalesce(1).write.parquet(path)


def apply_scaled_ridge(rows: DataFrame, model: DataFrame) -> DataFrame:
    """(iso3, year, target, horizon, prediction) of a saved model, which has one row per target and horizon."""
    scaled = F.zip_with(F.zip_with("x", "mean", lambda a, b: a - b), "spread", lambda a, b: a / b)
    total = F.aggregate(F.zip_with(scaled, "coef", lambda a, b: a * b), F.col("intercept"), lambda total, v: total + v)
    pairs = [F.struct(F.lit(r["target"]).alias("target"), F.lit(r["horizon"]).alias("horizon")) for r in model.select("target", "horizon").collect()]
    return rows.select("*", F.inline(F.array(*pairs))).join(F.broadcast(model), ["target", "horizon"]).select("iso3", "year", "target", "horizon", total.alias("prediction"))


def stack_predictions(lp: DataFrame, specs: list[tuple[str, int]], p: int, folds: DataFrame, test: DataFrame, groups: int = STACK_GROUPS) -> DataFrame:
    """Predictions for the ``test`` rows by a ridge regression on those of the first five pooled regressors.

    The ridge learns from the training rows, each predicted by fits that left
    out its year: inner fit g of a fold leaves out the years with
    year % groups == g.  The test rows are predicted by fits on all training
    years, which count as group -1, so that one pass serves both.
    """
    spark = lp.sparkSession
    # Bounded by targets x horizons x folds x groups.
    inner = folds.crossJoin(spark.range(-1, groups).select(F.col("id").cast("int").alias("group")))
    train = _keys_from_labels(lp, specs).join(F.broadcast(folds.select("target", "horizon", "fold", "train_end_year")), ["target", "horizon"])
    train = train.where("year <= train_end_year").drop("train_end_year").withColumn("group", F.pmod("year", F.lit(groups)).cast("int"))

    rows = train.unionByName(test.select(*OUT_COLUMNS[:-1], F.lit(-1).alias("group")))
    wide = five_predictions(lp, specs, p, rows, inner, groups).groupBy(*OUT_COLUMNS[:-1], "group").pivot("model", list(FIRST_FIVE)).agg(F.first("prediction"))
    bases = wide.select(*OUT_COLUMNS[:-1], "group", F.array(*FIRST_FIVE).alias("x")).checkpoint(eager=True)
    moments = regression.moments_by_key(bases.where("group >= 0").withColumnRenamed("label", "y"), ["target", "horizon", "fold"], len(FIRST_FIVE))
    stacker = regression.fit_ridge(moments.checkpoint(eager=True), len(FIRST_FIVE))
    return regression.predict(bases.where("group = -1"), stacker).select(*OUT_COLUMNS)


def stacked_ensemble_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ridge (penalty 1) on out-of-fold predictions of the first five pooled regressors, per target, horizon and fold."""
    lp, specs, feats, folds, test = fold_design(spark, data_dir)
    return stack_predictions(lp, specs, len(feats), folds, test.drop("x"))


def neural_regression_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Dense networks (100-50, and 128-64-32 with dropout) per target, horizon and fold, trained with Adam."""
    return learner_backtest(spark, data_dir, ["neural_regression_1", "neural_regression_2"])
