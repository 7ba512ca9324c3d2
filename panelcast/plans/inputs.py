"""Shared inputs of the jobs: the stored tables and the panels derived from them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from panelcast.operators.observations import assemble_panel, clean_observations
from panelcast.operators.panel import build_feature_panel, filled_panel
from panelcast.sources.tables import read_side_tables, read_table


def observations(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "indicator_obs")


def clean_obs(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_observations(observations(spark, data_dir))


def panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return assemble_panel(observations(spark, data_dir))


def feature_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    return build_feature_panel(observations(spark, data_dir), read_side_tables(spark, data_dir))


def base_panel(spark: SparkSession, data_dir: str) -> DataFrame:
    """The feature panel without lags and rolling means."""
    return filled_panel(observations(spark, data_dir), read_side_tables(spark, data_dir))


def forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_forecasts")


def metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "model_metrics")
