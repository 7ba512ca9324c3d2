"""Jobs that derive supervised rows and backtest folds from the feature panel."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import TARGETS
from panelcast.operators import backtest
from panelcast.operators.history import realtime_backtest
from panelcast.operators.observations import assemble_panel
from panelcast.plans import inputs
from panelcast.session import checkpoint_root


def supervised_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    return backtest.supervised_keys(inputs.feature_panel(spark, data_dir))


def rolling_origin_folds_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Up to eight consecutive (train_end, test) year pairs per target and horizon."""
    return backtest.rolling_origin_folds(supervised_keys(spark, data_dir))


def chronological_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """First 60% of years train, the rest test, per target and horizon."""
    return backtest.chronological_holdout(supervised_keys(spark, data_dir))


def fold_assignment_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train/test role of every supervised row in every usable fold."""
    keys = supervised_keys(spark, data_dir).cache()
    return backtest.fold_assignment(keys, backtest.rolling_origin_folds(keys))


def backtest_splits_job(spark: SparkSession, data_dir: str, first_year: int = 2000, last_year: int = 2024) -> DataFrame:
    """Train and test years per target and horizon: rolling folds, or one holdout where years are few."""
    panel = assemble_panel(inputs.observations(spark, data_dir).where(F.col("year").between(first_year, last_year)))
    return backtest.backtest_splits(backtest.countable_rows(panel))


def leakage_audit_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Training rows per fold that carry knowledge from after the test year, and the clean rows that remain."""
    checkpoint_root(spark)
    panel = inputs.feature_panel(spark, data_dir).select("iso3", "year", *TARGETS).checkpoint(eager=True)
    return backtest.leakage_audit(panel, inputs.clean_obs(spark, data_dir))


def realtime_backtest_job(spark: SparkSession, data_dir: str, first_cutoff: int = 2000, last_cutoff: int = 2024) -> DataFrame:
    """How well simple forecasts would have done with the data known then, and with today's."""
    return realtime_backtest(inputs.observations(spark, data_dir), first_cutoff, last_cutoff)
