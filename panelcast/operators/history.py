"""What was known when: revisions of observations, and forecasts checked against later values."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.catalog import HORIZONS, INDICATORS, TARGETS
from panelcast.functions.columns import latest_ordering, nan_to_null
from panelcast.functions.metrics import rmse
from panelcast.operators.observations import clean_observations, usable_observations
from panelcast.operators.panel import area_window, filled


def observation_history(obs: DataFrame) -> DataFrame:
    """Every version of every observation with the time during which it was valid.

    Deliveries of one moment count as one, with the largest value.  A delivery
    that repeats the value before it opens no version.  The versions of a key
    follow each other without gaps; the last one has no ``valid_to``.
    """
    key = ["indicator", "iso3", "year"]
    deliveries = usable_observations(obs).groupBy(*key, "loaded_at").agg(F.max("value").alias("value"))
    in_time = Window.partitionBy(*key).orderBy("loaded_at")
    before = F.lag(F.struct("value")).over(in_time)
    versions = deliveries.withColumn("before", before).where(F.col("before").isNull() | ~F.col("before.value").eqNullSafe(F.col("value")))
    return versions.select(
        *key, F.row_number().over(in_time).alias("version"), "value", F.col("loaded_at").alias("valid_from"),
        F.lead("loaded_at").over(in_time).alias("valid_to"), (F.col("value") - F.col("before.value")).alias("change"),
    )


def forecast_verification(forecasts: DataFrame, obs: DataFrame) -> DataFrame:
    """Error of stored forecasts against the values observed since, per target, horizon and model.

    A forecast counts once its outcome and the value at its origin are known.
    ``skill`` is the share of the no-change forecast's error that it saves.
    """
    numbers = ("y_pred", "lower_ci", "upper_ci")
    rows = forecasts.distinct().withColumns({c: nan_to_null(F.col(c)) for c in numbers})
    known = clean_observations(obs).where(F.col("value").isNotNull()).select(F.col("indicator").alias("target"), "iso3", "year", "value")
    outcome = known.select("target", "iso3", F.col("year").alias("due"), F.col("value").alias("outcome"))
    joined = (
        rows.withColumn("due", F.col("year") + F.col("horizon"))
        .join(outcome, ["target", "iso3", "due"], "left").join(known.withColumnRenamed("value", "origin"), ["target", "iso3", "year"], "left")
    )
    verified = F.col("outcome").isNotNull() & F.col("origin").isNotNull() & F.col("y_pred").isNotNull()
    inside = F.coalesce((F.col("lower_ci") <= F.col("outcome")) & (F.col("outcome") <= F.col("upper_ci")), F.lit(False))
    root = lambda error: F.sqrt(F.avg(F.when(verified, error * error)))
    scored = joined.groupBy("target", "horizon", "model").agg(
        F.count(F.lit(1)).alias("forecasts"), F.count_if(verified).alias("verified"),
        root(F.col("outcome") - F.col("y_pred")).alias("rmse"), root(F.col("outcome") - F.col("origin")).alias("naive_rmse"),
        F.avg(F.when(verified, inside.cast("double"))).alias("coverage"),
    )
    skill = F.lit(1.0) - F.try_divide(F.col("rmse"), F.col("naive_rmse"))
    return scored.select("target", "horizon", "model", "forecasts", "verified", "rmse", "naive_rmse", skill.alias("skill"), "coverage")


def refresh_changes(obs: DataFrame, since: datetime, indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """Cells of the gap-filled panel that deliveries from ``since`` on changed: (indicator, iso3, year, change, before, after).

    ``change`` is new_row where the panel had no such row before, delivered
    where the cell's own observation changed, and filled where the value comes
    from another year.  Both panels are built in one pass over the deliveries.
    """
    order = latest_ordering("loaded_at", "value")
    early = F.col("loaded_at") < F.lit(since).cast("timestamp_ntz")
    winners = usable_observations(obs).groupBy("indicator", "iso3", "year").agg(
        F.max_by("value", order).alias("new"), F.max_by("value", F.when(early, order)).alias("old"), F.max(early).alias("was_there")
    )
    pick = lambda name, value: F.max(F.when(F.col("indicator") == name, F.col(value)))
    panel = winners.groupBy("iso3", "year").agg(
        F.max("was_there").alias("was_there"), *[pick(m, v).alias(f"{v}_{i}") for i, m in enumerate(indicators) for v in ("new", "old")]
    )
    w = area_window()
    # A row that is new holds no old values, so that it does not disturb the old panel's filling.
    cells = [
        F.struct(
            F.lit(m).alias("indicator"), F.when(F.col("was_there"), filled(f"old_{i}", w)).alias("before"), filled(f"new_{i}", w).alias("after"),
            F.col(f"new_{i}").eqNullSafe(F.col(f"old_{i}")).alias("same"),
        )
        for i, m in enumerate(indicators)
    ]
    rows = panel.select("iso3", "year", "was_there", F.array(*cells).alias("cells")).select("iso3", "year", "was_there", F.inline("cells"))
    change = F.when(~F.col("was_there"), "new_row").when(~F.col("same"), "delivered").otherwise("filled")
    return rows.where(~F.col("was_there") | ~F.col("before").eqNullSafe(F.col("after"))).select(
        "indicator", "iso3", "year", change.alias("change"), "before", "after"
    )


def _simple_forecasts(s: Column, cutoff: Column, horizon: int) -> dict[str, Column]:
    """Forecast per method from the known (year, value) pairs ``s``, latest first."""
    n, last, first = F.size(s), s[0], F.element_at(s, -1)
    recent = F.aggregate(F.slice(s, 1, 5), F.lit(0.0), lambda total, r: total + r["value"]) / 5
    ahead = cutoff + horizon - last["year"]
    drift = last["value"] + ahead * (last["value"] - first["value"]) / F.greatest(F.lit(1), n - 1)
    return {"naive": last["value"], "drift": drift, "moving_average": F.when(n >= 5, recent).otherwise(last["value"])}


def realtime_backtest(
    obs: DataFrame, first_cutoff: int = 2000, last_cutoff: int = 2024, targets: Sequence[str] = TARGETS, horizons: Sequence[int] = HORIZONS,
) -> DataFrame:
    """Error of simple forecasts from what was delivered before each cutoff year, and from what is known today.

    Both use the values of years before the cutoff; only areas that have both
    series and an outcome count.  Returns (target, horizon, cutoff_year, method,
    areas, rmse, hindsight_rmse).
    """
    history = observation_history(obs.where(F.col("indicator").isin(*targets))).where("value IS NOT NULL").withColumnRenamed("indicator", "target")
    # All versions of a series meet once, bounded by its years and revisions; every cutoff then picks its own in place.
    version = F.struct(
        "year", "value", F.greatest(F.col("year"), F.year("valid_from")).alias("after"), F.year("valid_to").alias("until"), F.isnull("valid_to").alias("current"))
    series = history.groupBy("target", "iso3").agg(F.collect_list(version).alias("versions"))
    cutoffs = series.select("target", "iso3", F.explode(F.sequence(F.lit(first_cutoff), F.lit(last_cutoff))).alias("cutoff_year"), "versions")
    cutoff = F.col("cutoff_year")
    pairs = lambda known: F.sort_array(F.transform(F.filter("versions", known), lambda v: F.struct(v["year"].alias("year"), v["value"].alias("value"))), asc=False)
    known = cutoffs.select(
        "target", "cutoff_year", "versions", pairs(lambda v: (v["after"] < cutoff) & (v["current"] | (cutoff <= v["until"]))).alias("then"),
        pairs(lambda v: v["current"] & (v["year"] < cutoff)).alias("today"),
    ).where((F.size("then") > 0) & (F.size("today") > 0))
    rows = []
    for h in horizons:
        due = cutoff + h
        outcome = F.get(F.filter("versions", lambda v: v["current"] & (v["year"] == due)), F.lit(0))["value"]
        then, today = (_simple_forecasts(F.col(c), cutoff, h) for c in ("then", "today"))
        rows += [F.struct(F.lit(h).alias("horizon"), F.lit(m).alias("method"), outcome.alias("outcome"), then[m].alias("then"), today[m].alias("today")) for m in then]
    scored = known.select("target", "cutoff_year", F.inline(F.array(*rows))).where("outcome IS NOT NULL")
    return scored.groupBy("target", "horizon", "cutoff_year", "method").agg(
        F.count(F.lit(1)).alias("areas"), rmse("outcome", "then").alias("rmse"), rmse("outcome", "today").alias("hindsight_rmse")
    )
