"""Panel building: side-table enrichment, gap filling, lags, rolling means, validation.

All per-area window work shares one window specification, so Catalyst plans
it as a single exchange on the area and one sort; every derived column is
produced in one ``select`` rather than a ``withColumn`` loop.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.catalog import BASE_MEASURES, INDICATORS, LAGS, ROLL_WINDOWS, SIDE_TABLES
from panelcast.operators.observations import assemble_panel


def area_window(entity: str = "iso3", period: str = "year"):
    return Window.partitionBy(entity).orderBy(period)


def side_table_measures(side: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row per (iso3, year) of a side table, ready for a left join.

    Exact repeated rows count once; a key held by two or more different rows
    gets NULL measures.  Done in one partially-aggregated pass: the smallest and
    largest whole row per key are equal exactly when the key's rows agree.
    """
    cols = [c for c in side.columns]
    row = F.struct(*[F.col(c) for c in cols])
    agg = side.where(F.col("iso3").isNotNull() & F.col("year").isNotNull()).groupBy("iso3", "year").agg(
        F.min(row).alias("lo"), F.max(row).alias("hi")
    )
    agree = F.col("lo").eqNullSafe(F.col("hi"))
    return agg.select(
        "iso3",
        "year",
        *[F.when(agree, F.col(f"lo.{m}")).cast("double").alias(m) for m in measures],
    )


def enrich_panel(
    panel: DataFrame,
    sides: Mapping[str, DataFrame],
    side_measures: Mapping[str, Sequence[str]] = SIDE_TABLES,
) -> DataFrame:
    """Left-join each side table's measures onto the panel by (iso3, year).

    Side rows without a panel row are not added.  Adaptive execution picks a
    broadcast join when a side table turns out small at run time and a
    sort-merge join otherwise, so no size is assumed here.
    """
    out = panel
    for name, measures in side_measures.items():
        if name not in sides:
            continue
        present = [m for m in measures if m in sides[name].columns]
        out = out.join(side_table_measures(sides[name], present), ["iso3", "year"], "left")
    return out


def filled(c: str, w, entity: str = "iso3") -> Column:
    """Forward fill, then back fill the leading gap; an all-null series stays null.

    After a forward fill only the leading gap is still empty, and its back
    fill is the area's first non-null value, computed once per area rather
    than once per row.
    """
    fwd = F.last(F.col(c), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))
    bwd = F.first(F.col(c), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))
    return F.coalesce(fwd, bwd)


def forward_filled(c: str, w) -> Column:
    return F.last(F.col(c), ignorenulls=True).over(w.rowsBetween(Window.unboundedPreceding, 0))


def rolling_mean(c: str, w, n: int, min_count: int | None = None) -> Column:
    """Trailing mean of the current and n-1 previous rows, NULL under min_count values."""
    need = max(2, n // 2) if min_count is None else min_count
    frame = w.rowsBetween(1 - n, 0)
    return F.when(F.count(F.col(c)).over(frame) >= need, F.avg(F.col(c)).over(frame))


def feature_columns(measures: Sequence[str] = BASE_MEASURES) -> list[str]:
    """Names of the engineered columns, in the order the feature panel emits them."""
    lag_cols = [f"{m}_lag{lag}" for m in measures for lag in LAGS]
    roll_cols = [f"{m}_rollmean{n}" for m in measures for n in ROLL_WINDOWS]
    return list(measures) + lag_cols + roll_cols


def _q(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def feature_expressions(measures: Sequence[str], entity: str = "iso3", period: str = "year") -> tuple[list[str], list[str]]:
    """SQL text of the fill step and of the lag and rolling-mean step.

    Several hundred window expressions are parsed on the JVM in one call each,
    which is much cheaper to plan than building them column by column.
    """
    w = f"PARTITION BY {_q(entity)} ORDER BY {_q(period)}"
    fill = [
        f"coalesce(last({_q(m)}, true) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), "
        f"first({_q(m)}, true) OVER ({w} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING)) AS {_q(m)}"
        for m in measures
    ]
    lags = [f"lag({_q(m)}, {k}) OVER ({w}) AS {_q(f'{m}_lag{k}')}" for m in measures for k in LAGS]
    rolls = []
    for m in measures:
        for n in ROLL_WINDOWS:
            frame = f"{w} ROWS BETWEEN {n - 1} PRECEDING AND CURRENT ROW"
            rolls.append(
                f"CASE WHEN count({_q(m)}) OVER ({frame}) >= {max(2, n // 2)} "
                f"THEN avg({_q(m)}) OVER ({frame}) END AS {_q(f'{m}_rollmean{n}')}"
            )
    return fill, lags + rolls


def filled_panel(
    obs: DataFrame,
    sides: Mapping[str, DataFrame],
    indicators: Sequence[str] = INDICATORS,
) -> DataFrame:
    """The base measures of the modelling panel: assemble, enrich and fill.

    Its plan is far smaller than that of ``build_feature_panel``, whose rows
    and base measures it has.
    """
    panel = enrich_panel(assemble_panel(obs, indicators), sides)
    fill, _ = feature_expressions([c for c in panel.columns if c not in ("iso3", "year")])
    return panel.selectExpr("iso3", "year", *fill)


def build_feature_panel(
    obs: DataFrame,
    sides: Mapping[str, DataFrame],
    indicators: Sequence[str] = INDICATORS,
) -> DataFrame:
    """The modelling panel: assemble, enrich, fill, then lags and rolling means.

    Columns: iso3, year, the 50 base measures (filled), three lags of each and
    the 3- and 5-row rolling means of each.  Filling happens before the
    derived columns, so lags and means see filled values.  All windows share
    one partitioning on the area, so the plan has one exchange for them.
    """
    base = filled_panel(obs, sides, indicators)
    measures = [c for c in base.columns if c not in ("iso3", "year")]
    _, derived = feature_expressions(measures)
    return base.selectExpr("iso3", "year", *[_q(m) for m in measures], *derived)


def panel_base_measures(feature_panel: DataFrame) -> list[str]:
    return [c for c in feature_panel.columns if c not in ("iso3", "year") and "_lag" not in c and "_roll" not in c]
