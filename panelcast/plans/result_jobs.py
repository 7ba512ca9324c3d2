"""Jobs over stored forecasts and backtest metrics: scoring, audits and serving."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.operators import audit, results
from panelcast.operators.history import forecast_verification
from panelcast.operators.observations import clean_observations
from panelcast.plans import inputs
from panelcast.session import checkpoint_root, scratch_path


def demographic_parity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap between the highest and lowest per-area positive-prediction rate."""
    return audit.fairness_summary(inputs.forecasts(spark, data_dir)).select("groups", "demographic_parity")


def equal_opportunity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gap in true-positive rate across areas that have an actual positive."""
    return audit.fairness_summary(inputs.forecasts(spark, data_dir)).select(
        F.col("eo_groups").alias("groups"), "equal_opportunity"
    )


def disparate_impact_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Smallest area code's positive rate over the highest area rate."""
    return audit.fairness_summary(inputs.forecasts(spark, data_dir)).select("reference_group", "disparate_impact")


def fairness_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parity, opportunity, impact and spread of per-area mean predictions."""
    return audit.fairness_summary(inputs.forecasts(spark, data_dir)).select(
        "groups", "demographic_parity", "equal_opportunity", "disparate_impact", "statistical_parity"
    )


def group_accuracy_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """MAE, RMSE, R squared and count of stored forecasts per area."""
    return audit.group_accuracy(inputs.forecasts(spark, data_dir)).select("iso3", "n", "mae", "rmse", "r2")


def systematic_bias_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas whose residuals lean one way."""
    return audit.systematic_bias(inputs.forecasts(spark, data_dir))


def latest_attribute_join_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each forecast row with its area's latest GDP per capita, NULL kept."""
    return audit.latest_attribute_join(inputs.forecasts(spark, data_dir), inputs.clean_obs(spark, data_dir)).select(
        *results.FORECAST_COLUMNS, "latest_gdp_per_capita"
    )


def error_attribute_correlation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlation of residuals with the area's latest GDP per capita."""
    joined = audit.latest_attribute_join(inputs.forecasts(spark, data_dir), inputs.clean_obs(spark, data_dir))
    return audit.error_attribute_correlation(joined)


def interval_coverage_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of rows whose actual lies in the stored interval."""
    return audit.interval_coverage(inputs.forecasts(spark, data_dir))


def missingness_by_entity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Percent of empty feature-panel cells per area, worst first."""
    return audit.missingness_by_entity(inputs.feature_panel(spark, data_dir))


def coverage_balance_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Spread of years and rows per area."""
    return audit.coverage_balance(inputs.panel(spark, data_dir))


def underrepresented_entities_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Areas with fewer rows than the 25th percentile."""
    return audit.underrepresented_entities(inputs.panel(spark, data_dir))


def bias_audit_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every audit measure in one row; shared inputs are checkpointed once."""
    checkpoint_root(spark)
    obs = inputs.observations(spark, data_dir)
    forecasts = inputs.forecasts(spark, data_dir).checkpoint(eager=True)
    panel = inputs.panel(spark, data_dir).checkpoint(eager=True)
    return audit.audit_measures(forecasts, clean_observations(obs), panel, inputs.feature_panel(spark, data_dir))


def bias_audit_report_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """Audit findings that fire, or one all-clear row.

    The full audit, every measure and the findings, is written to ``out_path``
    (by default beneath the checkpoint folder) as one nested JSON document.
    """
    measures = bias_audit_measures(spark, data_dir).cache()
    findings = audit.audit_findings(measures)
    doc = audit.audit_report_document(measures, findings)
    doc.coalesce(1).write.json(out_path or scratch_path(spark, "bias-audit"))
    return findings


def error_metrics_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """RMSE, MAE, R squared, MAPE and within-10% share per target, horizon and model."""
    return results.error_metrics(inputs.forecasts(spark, data_dir)).select(
        "target", "horizon", "model", "n_test", "rmse", "mae", "r2", "mape", "accuracy_pct"
    )


def prediction_intervals_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Normal 95% intervals from the residual spread per target, horizon and model."""
    return results.prediction_intervals(inputs.forecasts(spark, data_dir))


def forecast_summary_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rows, mean prediction and mean actual per target, horizon and model."""
    return results.forecast_summary(inputs.forecasts(spark, data_dir))


def residual_histogram_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Thirty equal-width residual bins per target and horizon."""
    return results.residual_histogram(inputs.forecasts(spark, data_dir), 30)


def calibration_line_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Least-squares line of prediction on actual per area, target and horizon."""
    return results.calibration_line(inputs.forecasts(spark, data_dir))


def leaderboard_macro_average_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per target and horizon, model-weighted means of RMSE and MAE statistics."""
    return results.leaderboard_macro_average(inputs.metrics(spark, data_dir))


def compare_models_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest leaderboards at five grouping levels."""
    return results.compare_models(inputs.metrics(spark, data_dir))


def best_model_by_mean_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Model with the lowest mean RMSE per target and horizon, and overall."""
    return results.best_model_by_mean(inputs.metrics(spark, data_dir))


def best_single_run_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The single lowest-RMSE backtest row per target and horizon."""
    return results.best_single_run(inputs.metrics(spark, data_dir))


def result_filter_job(
    spark: SparkSession,
    data_dir: str,
    iso3s: Sequence[str] | None = None,
    targets: Sequence[str] | None = None,
    horizons: Sequence[int] | None = None,
    models: Sequence[str] | None = None,
) -> DataFrame:
    """Stored forecasts filtered by any supplied lists; an absent list does not filter."""
    return results.result_filter(inputs.forecasts(spark, data_dir), iso3s, targets, horizons, models)


def ordered_forecast_extract_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Stored forecasts in presentation order with a position column."""
    return results.ordered_forecast_extract(inputs.forecasts(spark, data_dir))


def top_movers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Largest predicted rises, falls and levels per target and horizon."""
    return results.top_movers(inputs.forecasts(spark, data_dir), inputs.clean_obs(spark, data_dir), 5)


def horizon_extrapolation_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Five-year predictions stretched linearly to ten and twenty years."""
    return results.horizon_extrapolation(inputs.forecasts(spark, data_dir), inputs.clean_obs(spark, data_dir))


def forecast_verification_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Error of stored forecasts against the values observed since, and their skill against no change."""
    return forecast_verification(inputs.forecasts(spark, data_dir), inputs.observations(spark, data_dir))
