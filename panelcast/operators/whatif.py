"""What-if projections: every area x preset x future year in one projection.

A scenario is data: per measure a rule ``+a`` (x + a*t), ``*r`` (x*(1 + r*t)),
never compounded, with an optional cap or floor that applies at every t.
t counts from 0 in the first projected year.  The recession preset is a
piecewise rule on the step rank.  Rules on absent measures are skipped and a
NULL value stays NULL.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.functions.columns import clip, nan_to_null, pct_change


@dataclass(frozen=True)
class Rule:
    measure: str
    kind: str  # "add" or "scale"
    rate: float
    cap: float | None = None
    floor: float | None = None


@dataclass(frozen=True)
class Scenario:
    name: str
    category: str
    description: str
    rules: tuple[Rule, ...] = ()


def add(m, a, cap=None, floor=None):
    return Rule(m, "add", a, cap, floor)


def scale(m, r, cap=None, floor=None):
    return Rule(m, "scale", r, cap, floor)


# The trend presets: per measure, a linear add or a linear growth rate per year.
PRESETS: dict[str, Scenario] = {
    "baseline": Scenario("baseline", "Baseline", "Current trends continue unchanged"),
    "rapid_ai": Scenario("rapid_ai", "Technology-Driven", "Fast AI and digital adoption", (
        scale("internet_users", 0.15, cap=100), add("rd_spend_pct_gdp", 0.05), add("tertiary_enrollment", 0.3),
        scale("high_tech_exports", 0.12), add("automation_risk", 0.02),
    )),
    "automation_surge": Scenario("automation_surge", "Technology-Driven", "Automation displaces routine work", (
        add("automation_risk", 0.03), scale("ai_adoption_index", 0.2), add("unemployment_rate", 0.5),
        add("industry_employment_share", -0.4), add("services_employment_share", 0.2),
        scale("high_tech_exports", 0.15),
    )),
    "remote_work_expansion": Scenario("remote_work_expansion", "Work Model Shifts", "Remote work becomes widespread", (
        add("internet_users", 0.8, cap=100), add("services_employment_share", 0.15, cap=90),
        add("urban_population", -0.05), add("remote_work_percentage", 3.5, cap=70),
    )),
    "hybrid_work_standard": Scenario("hybrid_work_standard", "Work Model Shifts", "Hybrid work is the norm", (
        add("remote_work_percentage", 2.0, cap=60), add("internet_users", 0.5),
        add("labor_force_participation", 0.15), add("services_employment_share", 0.1),
    )),
    "green_transition": Scenario("green_transition", "Economic", "Shift to a green economy", (
        add("rd_spend_pct_gdp", 0.04), add("industry_employment_share", -0.2),
        add("services_employment_share", 0.2), add("education_expenditure", 0.1),
        add("remote_work_percentage", 2.5),
    )),
    "skills_gap_crisis": Scenario("skills_gap_crisis", "Social & Education", "Skills fall behind demand", (
        add("tertiary_enrollment", 0.05), add("unemployment_rate", 0.3), add("rd_spend_pct_gdp", 0.02),
        add("vulnerable_employment", 0.4),
    )),
    "education_revolution": Scenario("education_revolution", "Social & Education", "Large education investment", (
        add("tertiary_enrollment", 0.5, cap=95), add("education_expenditure", 0.15),
        add("adult_literacy", 0.2, cap=100), add("unemployment_rate", -0.2, floor=2),
        scale("gdp_per_capita", 0.02),
    )),
    "recession_shock": Scenario("recession_shock", "Economic", "Two-year shock, five recovery years"),
}

TECH_PRESETS = ("baseline", "rapid_ai", "automation_surge", "remote_work_expansion", "hybrid_work_standard")
POLICY_PRESETS = ("green_transition", "skills_gap_crisis", "education_revolution")


def extend_panel(panel: DataFrame, horizon: int = 20, measures: Sequence[str] | None = None) -> DataFrame:
    """Copy each area's latest row to years L+1 .. L+h with a ``step`` column.

    One aggregate per area picks the latest row; ``explode`` makes the steps.
    """
    if horizon < 1:
        raise ValueError("horizon must be at least 1")
    measures = list(measures) if measures is not None else [c for c in panel.columns if c not in ("iso3", "year")]
    last = panel.groupBy("iso3").agg(F.max_by(F.struct("year", *measures), "year").alias("r"))
    return last.select(
        "iso3", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"), "r"
    ).select("iso3", (F.col("r.year") + F.col("step")).alias("year"), "step", *[F.col(f"r.{m}").alias(m) for m in measures])


def _trend_expr(col: Column, rule: Rule, t: Column) -> Column:
    out = col + F.lit(rule.rate) * t if rule.kind == "add" else col * (F.lit(1.0) + F.lit(rule.rate) * t)
    return clip(out, lower=rule.floor, upper=rule.cap)


def _recession_expr(m: str, x: Column, r: Column) -> Column | None:
    f = (r - 1) / F.lit(5.0)
    shock = r <= 1
    recovery = (r >= 2) & (r <= 6)
    if m == "gdp_per_capita":
        return F.when(shock, x * 0.92).when(recovery, x * (F.lit(1.0) + F.lit(0.015) * f)).otherwise(x)
    if m == "unemployment_rate":
        return F.when(shock, x + 4).when(recovery, x + F.lit(2.0) * (F.lit(1.0) - f)).otherwise(x)
    if m == "labor_force_participation":
        return F.when(shock, x - 2.5).otherwise(x)
    if m == "gdp_growth":
        return F.when(shock, F.lit(-5.0)).otherwise(x)
    return None


def scenario_expr(scenario: Scenario, m: str, t: Column) -> Column:
    x = F.col(m)
    if scenario.name == "recession_shock":
        e = _recession_expr(m, x, t)
        return e if e is not None else x
    for rule in scenario.rules:
        if rule.measure == m:
            return _trend_expr(x, rule, t)
    return x


def project_scenarios(start_rows: DataFrame, scenarios: Sequence[str], horizon: int = 20,
                      measures: Sequence[str] | None = None) -> DataFrame:
    """Project each area's latest row under each preset in one pass.

    The preset names are exploded onto every extended row (a generator, no
    join and no shuffle) and each measure is one CASE over the preset, so the
    latest rows are read once whatever the number of presets.
    """
    unknown = [s for s in scenarios if s not in PRESETS]
    if unknown:
        raise ValueError(f"unknown scenario(s): {', '.join(unknown)}")
    frame = extend_panel(start_rows, horizon, measures)
    ms = [c for c in frame.columns if c not in ("iso3", "year", "step")]
    t = F.col("step") - 1
    fanned = frame.select(F.explode(F.array(*[F.lit(s) for s in scenarios])).alias("scenario"), "*")
    cols = []
    for m in ms:
        expr = None
        for name in scenarios:
            e = scenario_expr(PRESETS[name], m, t)
            if e is F.col(m) or (name != "recession_shock" and not any(r.measure == m for r in PRESETS[name].rules)):
                continue
            if name == "recession_shock" and m not in ("gdp_per_capita", "unemployment_rate",
                                                        "labor_force_participation", "gdp_growth"):
                continue
            cond = F.col("scenario") == F.lit(name)
            expr = F.when(cond, e) if expr is None else expr.when(cond, e)
        out = F.col(m) if expr is None else expr.otherwise(F.col(m))
        cols.append(out.cast("double").alias(m))
    return fanned.select("scenario", "iso3", "year", *cols)


def history_with_projections(panel: DataFrame, projections: DataFrame, measures: Sequence[str]) -> DataFrame:
    hist = panel.select(F.lit("historical").alias("scenario"), "iso3", "year", *measures)
    both = hist.unionByName(projections.select("scenario", "iso3", "year", *measures))
    return both.unpivot(["scenario", "iso3", "year"], list(measures), "measure", "value").select(
        "measure", "scenario", "iso3", "year", "value"
    )


def scenario_outcomes(projections: DataFrame, panel: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Final projected value per (scenario, area, measure) against baseline and last actual."""
    final = projections.groupBy("scenario", "iso3").agg(
        F.max_by(F.struct(*measures), "year").alias("f")
    ).select("scenario", "iso3", *[F.col(f"f.{m}").alias(m) for m in measures])
    final_long = final.unpivot(["scenario", "iso3"], list(measures), "measure", "final")
    base = final_long.where(F.col("scenario") == "baseline").select("iso3", "measure", F.col("final").alias("baseline_final"))
    last = panel.groupBy("iso3").agg(F.max_by(F.struct(*measures), "year").alias("l")).select(
        "iso3", *[F.col(f"l.{m}").alias(m) for m in measures]
    ).unpivot(["iso3"], list(measures), "measure", "last_actual")
    out = final_long.join(base, ["iso3", "measure"], "left").join(last, ["iso3", "measure"], "left")
    return out.select(
        "scenario", "iso3", "measure", "final", "baseline_final", "last_actual",
        pct_change(F.col("final"), F.col("baseline_final")).alias("pct_vs_baseline"),
        pct_change(F.col("final"), F.col("last_actual")).alias("pct_vs_actual"),
    )


def scenario_impact_matrix(outcomes: DataFrame) -> DataFrame:
    both = F.col("final").isNotNull() & F.col("last_actual").isNotNull()
    change = F.when(both, F.when(F.col("last_actual") == 0, F.lit(0.0)).otherwise(
        F.lit(100.0) * (F.col("final") - F.col("last_actual")) / F.abs(F.col("last_actual"))))
    return outcomes.groupBy("scenario", "measure").agg(
        F.count("final").alias("areas"),
        F.avg("final").alias("mean_final"),
        F.avg(change).alias("mean_change_pct"),
    )


#: An example of a user's own scenario.
EXAMPLE_RULES = (
    add("unemployment_rate", -0.3, floor=2), scale("internet_users", 0.05, cap=100), add("internet_users", -0.5),
    scale("gdp_per_capita", 0.01), add("robot_density", 1.0),
)


def latest_known(panel: DataFrame, measures: Sequence[str]) -> DataFrame:
    """Each area's last year, and the latest non-null value of every measure."""
    known = lambda m: nan_to_null(F.col(m))
    return panel.groupBy("iso3").agg(
        F.max("year").alias("year"), *[F.max_by(known(m), F.when(known(m).isNotNull(), F.col("year"))).alias(m) for m in measures]
    )


def rule_expressions(rules: Sequence[Rule], measures: Sequence[str], t: Column) -> dict[str, Column]:
    """The column that an ordered list of rules makes of each measure.

    A rule works on what earlier rules made of its measure.  Rules on measures
    that are not there are skipped; an unknown kind raises ValueError.
    """
    unknown = {r.kind for r in rules} - {"add", "scale"}
    if unknown:
        raise ValueError(f"unknown rule kind(s): {', '.join(sorted(unknown))}")
    columns = {m: F.col(m) for m in measures}
    for rule in rules:
        if rule.measure in columns:
            columns[rule.measure] = _trend_expr(columns[rule.measure], rule, t)
    return columns


def project_rules(panel: DataFrame, rules: Sequence[Rule], horizon: int = 20, measures: Sequence[str] | None = None) -> DataFrame:
    """Project every area's latest known values under a list of rules, one row per future year."""
    measures = list(measures) if measures is not None else [c for c in panel.columns if c not in ("iso3", "year")]
    steps = latest_known(panel, measures).select("*", F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    columns = rule_expressions(rules, measures, F.col("step") - 1)
    return steps.select("iso3", (F.col("year") + F.col("step")).alias("year"), *[columns[m].cast("double").alias(m) for m in measures])
