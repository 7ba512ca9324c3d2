"""Jobs over the indicator observations and the panels built from them."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import INDICATORS
from panelcast.operators import explore
from panelcast.operators.history import observation_history, refresh_changes
from panelcast.operators.observations import usable_observations
from panelcast.operators.panel import enrich_panel
from panelcast.plans import inputs
from panelcast.sources.tables import read_side_tables


def assemble_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Wide panel: one row per (iso3, year), one column per indicator."""
    return inputs.panel(spark, data_dir)


def enrich_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel with the four side tables' measures left-joined by (iso3, year)."""
    return enrich_panel(inputs.panel(spark, data_dir), read_side_tables(spark, data_dir))


def validate_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Key violations of the raw observations, one row per check."""
    return validate_observations(inputs.observations(spark, data_dir))


def validate_observations(obs: DataFrame) -> DataFrame:
    """Null keys, conflicting repeated keys and a missing numeric column.

    Conflicts are found in one partially-aggregated pass: a key's smallest and
    largest whole row differ exactly when it holds two distinct rows.
    """
    counts = obs.agg(
        F.count_if(F.col("iso3").isNull()).alias("null_iso3"),
        F.count_if(F.col("year").isNull()).alias("null_year"),
        (F.count("value") if "value" in obs.columns else F.lit(0)).alias("_numeric"),
    )
    row = F.struct(*[F.col(c) for c in obs.columns])
    conflicts = (
        obs.where(F.col("iso3").isNotNull() & F.col("year").isNotNull())
        .groupBy("indicator", "iso3", "year")
        .agg(F.min(row).alias("lo"), F.max(row).alias("hi"))
        .where(~F.col("lo").eqNullSafe(F.col("hi")))
        .select(F.concat_ws("|", "indicator", "iso3", F.col("year").cast("string")).alias("k"))
    )
    n_conf = conflicts.agg(F.count(F.lit(1)).alias("n"))
    examples = conflicts.orderBy("k").limit(10).agg(F.sort_array(F.collect_list("k")).alias("ex"))
    empty = F.array().cast("array<string>")
    base = counts.crossJoin(n_conf).crossJoin(examples)
    rows = F.array(
        F.struct(F.lit("null_iso3").alias("check"), F.col("null_iso3").cast("long").alias("violations"), empty.alias("examples")),
        F.struct(F.lit("null_year").alias("check"), F.col("null_year").cast("long").alias("violations"), empty.alias("examples")),
        F.struct(F.lit("repeated_key").alias("check"), F.col("n").cast("long").alias("violations"),
                 F.coalesce(F.col("ex"), empty).alias("examples")),
        F.struct(F.lit("no_numeric").alias("check"), F.when(F.col("_numeric") > 0, 0).otherwise(1).cast("long").alias("violations"),
                 empty.alias("examples")),
    )
    return base.select(F.inline(rows))


def fill_forward_backward_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area: last earlier value, else first later value, for the 28 indicators."""
    return explore.long_panel_features(inputs.panel(spark, data_dir), INDICATORS, "ffill_bfill")


def fill_forward_median_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forward fill per area, then the indicator's exact median of the filled values."""
    return explore.fill_forward_median(inputs.panel(spark, data_dir), INDICATORS)


def lag_features_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values one, two and three panel rows back, per indicator and area."""
    return explore.long_panel_features(inputs.panel(spark, data_dir), INDICATORS, "lags")


def rolling_means_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trailing 3- and 5-row means per indicator and area, needing 2 values."""
    return explore.long_panel_features(inputs.panel(spark, data_dir), INDICATORS, "rolling")


def missing_profile_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Null count and percent per panel column, most missing first."""
    return explore.missing_profile(inputs.panel(spark, data_dir))


def deduplicate_rows_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct raw observation rows with their copy counts."""
    return explore.deduplicate_rows(inputs.observations(spark, data_dir))


def missing_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Observed areas absent from each side table."""
    obs = usable_observations(inputs.observations(spark, data_dir))
    return explore.missing_entities(obs, read_side_tables(spark, data_dir))


def panel_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas, year range, indicator count and rows of the panel."""
    obs = usable_observations(inputs.observations(spark, data_dir))
    return explore.panel_summary(obs, inputs.panel(spark, data_dir))


def describe_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, mean, sample std, min and max of every indicator."""
    return explore.describe_measures(inputs.clean_obs(spark, data_dir))


def entity_stats_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per area and indicator: mean, spread, extremes, latest non-null value."""
    return explore.entity_stats(inputs.clean_obs(spark, data_dir))


def total_growth_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent change per indicator and area between its first and last panel year."""
    return explore.total_growth(inputs.clean_obs(spark, data_dir))


def correlation_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pairwise-complete correlation of every ordered indicator pair."""
    return explore.correlation_matrix(inputs.panel(spark, data_dir), INDICATORS)


def period_trend_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of each indicator across areas per year."""
    return explore.period_trend(inputs.clean_obs(spark, data_dir))


def entity_profiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean of every indicator per area."""
    return explore.entity_profiles(inputs.panel(spark, data_dir), INDICATORS)


def standardize_measures_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Z-scores of every indicator with population mean and std over the panel."""
    return explore.standardize(inputs.panel(spark, data_dir), INDICATORS)


def random_holdout_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Seeded, repeatable 80/20 split of panel rows."""
    return explore.random_holdout(inputs.panel(spark, data_dir), seed=42, test_share=0.2)


def latest_snapshot_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Panel rows at the latest year present anywhere."""
    return explore.latest_snapshot(inputs.panel(spark, data_dir))


def top_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per indicator, the ten highest areas in the latest year."""
    return explore.top_entities(inputs.clean_obs(spark, data_dir), k=10)


def entity_slice_job(spark: SparkSession, data_dir: str, areas: Sequence[str] | None = None) -> DataFrame:
    """Panel rows of the requested areas; fails naming any unknown code.

    Without a request it serves the three first area codes of the panel.
    """
    p = inputs.panel(spark, data_dir)
    if areas is None:
        areas = [r.iso3 for r in p.select("iso3").distinct().orderBy("iso3").limit(3).collect()]
    missing = explore.unknown_areas(p, areas)
    if missing:
        raise ValueError(f"unknown area code(s): {', '.join(missing)}")
    return explore.entity_slice(p, areas)


def build_feature_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The modelling panel: enriched, filled, with lags 1-3 and 3/5-row rolling means of every measure."""
    return inputs.feature_panel(spark, data_dir)


def filter_values_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Values to pick from: areas of the panel, and areas, targets and horizons of stored results."""
    return explore.distinct_values({
        "panel": (inputs.observations(spark, data_dir).where("year IS NOT NULL"), ["iso3"]),
        "forecasts": (inputs.forecasts(spark, data_dir), ["iso3", "target", "horizon"]),
        "metrics": (inputs.metrics(spark, data_dir), ["target", "horizon"]),
    })


def modelling_table_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filled panel with time, interaction and lag features, complete rows only."""
    return explore.modelling_table(fill_forward_median_job(spark, data_dir))


def observation_history_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every version of every observation with the time during which it was valid."""
    return observation_history(inputs.observations(spark, data_dir))


def refresh_changes_job(spark: SparkSession, data_dir: str, since: datetime = datetime(2025, 1, 1)) -> DataFrame:
    """Cells of the gap-filled panel that deliveries from ``since`` on changed."""
    return refresh_changes(inputs.observations(spark, data_dir), since)
