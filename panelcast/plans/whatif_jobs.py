"""Jobs that project every area forward under the scenario presets."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from panelcast.catalog import BASE_MEASURES, INDICATORS
from panelcast.operators import whatif
from panelcast.operators.panel import enrich_panel, panel_base_measures
from panelcast.plans import inputs
from panelcast.session import checkpoint_root, scratch_path
from panelcast.sources import files
from panelcast.sources.tables import read_side_tables


def _start(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Filled base measures of the feature panel, checkpointed once.

    Projections, history and outcomes all read it, and the checkpoint keeps
    the windowed panel from being recomputed for each of them.
    """
    checkpoint_root(spark)
    fp = inputs.feature_panel(spark, data_dir)
    measures = panel_base_measures(fp)
    return fp.select("iso3", "year", *measures).checkpoint(eager=True), measures


def _written(df: DataFrame, out_path: str | None) -> DataFrame:
    """Write projections by scenario, by default beneath the checkpoint folder, and read them back."""
    return files.written(df, out_path or scratch_path(df.sparkSession, "projections"), ["scenario"])


def extend_panel_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Each area's latest panel row copied to the next 20 years."""
    return whatif.extend_panel(inputs.panel(spark, data_dir), 20, INDICATORS)


def project_tech_scenarios_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """20-year projections under the baseline, technology and work-model presets."""
    start, measures = _start(spark, data_dir)
    out = whatif.project_scenarios(start, whatif.TECH_PRESETS, 20, measures)
    return _written(out, out_path)


def project_policy_scenarios_job(spark: SparkSession, data_dir: str, out_path: str | None = None) -> DataFrame:
    """20-year projections under the green, skills-gap and education presets."""
    start, measures = _start(spark, data_dir)
    out = whatif.project_scenarios(start, whatif.POLICY_PRESETS, 20, measures)
    return _written(out, out_path)


def project_recession_shock_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """20-year projection under the recession preset."""
    start, measures = _start(spark, data_dir)
    return whatif.project_scenarios(start, ("recession_shock",), 20, measures)


def all_projections(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame, list[str]]:
    start, measures = _start(spark, data_dir)
    names = whatif.TECH_PRESETS + whatif.POLICY_PRESETS + ("recession_shock",)
    return whatif.project_scenarios(start, names, 20, measures), start, measures


def history_with_projections_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """History of every base indicator stacked with its projections under every preset."""
    proj, start, _ = all_projections(spark, data_dir)
    return whatif.history_with_projections(start, proj, INDICATORS)


def scenario_outcomes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Final projected value per preset against the baseline and the last actual."""
    proj, start, _ = all_projections(spark, data_dir)
    return whatif.scenario_outcomes(proj, start, INDICATORS)


def scenario_impact_matrix_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Mean final value and mean percent change per preset and measure."""
    proj, start, _ = all_projections(spark, data_dir)
    return whatif.scenario_impact_matrix(whatif.scenario_outcomes(proj, start, INDICATORS))


def custom_scenario_projection_job(spark: SparkSession, data_dir: str, rules: Sequence[whatif.Rule] = whatif.EXAMPLE_RULES) -> DataFrame:
    """20-year projection of every area under the user's own list of rules."""
    panel = enrich_panel(inputs.panel(spark, data_dir), read_side_tables(spark, data_dir))
    return whatif.project_rules(panel, rules, 20, BASE_MEASURES)
