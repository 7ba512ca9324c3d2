"""Exploration and data-quality queries over observations and the wide panel."""

from __future__ import annotations

from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.catalog import INDICATORS, SIDE_TABLES
from panelcast.operators.panel import area_window, filled, forward_filled, rolling_mean
from panelcast.functions.metrics import is_constant
from panelcast.operators.stats import exact_quantile


def long_panel_features(panel: DataFrame, indicators: Sequence[str], kind: str) -> DataFrame:
    """Per-indicator window features on the wide panel, returned long.

    ``kind`` is one of ``ffill_bfill``, ``lags`` or ``rolling``.  Working wide
    keeps one exchange and one sort on the area for every indicator at once.
    """
    w = area_window()
    cols = []
    for m in indicators:
        if kind == "ffill_bfill":
            cols.append(F.struct(F.lit(m).alias("indicator"), filled(m, w).alias("value")))
        elif kind == "ffill":
            cols.append(F.struct(F.lit(m).alias("indicator"), forward_filled(m, w).alias("value")))
        elif kind == "lags":
            cols.append(
                F.struct(
                    F.lit(m).alias("indicator"),
                    F.col(m).alias("value"),
                    *[F.lag(F.col(m), k).over(w).alias(f"lag{k}") for k in (1, 2, 3)],
                )
            )
        elif kind == "rolling":
            cols.append(
                F.struct(
                    F.lit(m).alias("indicator"),
                    F.col(m).alias("value"),
                    rolling_mean(m, w, 3).alias("rollmean3"),
                    rolling_mean(m, w, 5).alias("rollmean5"),
                )
            )
        else:
            raise ValueError(f"unknown feature kind {kind!r}")
    wide = panel.select("iso3", "year", F.array(*cols).alias("_f"))
    return wide.select("iso3", "year", F.inline("_f")).select("indicator", "iso3", "year", *[
        c for c in {"ffill_bfill": ["value"], "ffill": ["value"], "lags": ["value", "lag1", "lag2", "lag3"],
                    "rolling": ["value", "rollmean3", "rollmean5"]}[kind]
    ])


def fill_forward_median(panel: DataFrame, indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """Forward fill within each area, then the indicator's exact median of filled values."""
    ffilled = long_panel_features(panel, indicators, "ffill")
    med = exact_quantile(ffilled.select("indicator", "value"), ["indicator"], "value", 0.5, "median")
    return ffilled.join(med, "indicator", "left").select(
        "indicator", "iso3", "year", F.coalesce("value", "median").alias("value")
    )


def panel_summary(clean_obs: DataFrame, panel: DataFrame) -> DataFrame:
    """Areas, year range, indicator count and row count of the panel."""
    shape = panel.agg(
        F.count_distinct("iso3").alias("areas"),
        F.min("year").alias("first_year"),
        F.max("year").alias("last_year"),
        F.count(F.lit(1)).alias("rows"),
    )
    names = clean_obs.agg(F.count_distinct("indicator").alias("indicators"))
    return shape.crossJoin(names).select(
        "areas",
        "first_year",
        "last_year",
        F.concat_ws("-", F.col("first_year").cast("string"), F.col("last_year").cast("string")).alias("years_range"),
        "indicators",
        "rows",
    )


def describe_measures(clean_obs: DataFrame) -> DataFrame:
    return clean_obs.groupBy("indicator").agg(
        F.count("value").alias("count"),
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
    )


def entity_stats(clean_obs: DataFrame) -> DataFrame:
    """Per (indicator, area): mean, sample std, extremes and latest non-null value."""
    return clean_obs.groupBy("indicator", "iso3").agg(
        F.avg("value").alias("mean"),
        F.stddev_samp("value").alias("std"),
        F.min("value").alias("min"),
        F.max("value").alias("max"),
        F.max_by("value", F.when(F.col("value").isNotNull(), F.col("year"))).alias("latest"),
    )


def total_growth(clean_obs: DataFrame) -> DataFrame:
    """Percent change per (indicator, area) between the area's first and last panel year."""
    years = clean_obs.groupBy("iso3").agg(
        F.min("year").alias("y0"), F.max("year").alias("y1"), F.count_distinct("year").alias("ny")
    )
    ends = (
        clean_obs.join(years, "iso3")
        .where(F.col("ny") >= 2)
        .groupBy("indicator", "iso3")
        .agg(
            F.max(F.when(F.col("year") == F.col("y0"), F.col("value"))).alias("first"),
            F.max(F.when(F.col("year") == F.col("y1"), F.col("value"))).alias("last"),
        )
    )
    return ends.where(F.col("first").isNotNull() & F.col("last").isNotNull() & (F.col("first") != 0)).select(
        "indicator",
        "iso3",
        "first",
        "last",
        (F.lit(100.0) * (F.col("last") - F.col("first")) / F.abs(F.col("first"))).alias("growth_pct"),
    )


def correlation_matrix(panel: DataFrame, measures: Sequence[str] = INDICATORS) -> DataFrame:
    """Pairwise-complete Pearson correlation of every ordered pair of measures.

    Each task turns its rows into co-moment sums for all pairs at once with
    NumPy (values shifted by the global means for numerical stability), so a
    task emits one small block of pair statistics whatever its row count; a
    grouped sum then combines the blocks.  Per-pair minimum and maximum make
    the constant-column test exact.
    """
    measures = list(measures)
    means_row = panel.agg(*[F.avg(m).alias(m) for m in measures]).collect()[0]
    shift = np.array([means_row[m] if means_row[m] is not None else 0.0 for m in measures], dtype="float64")
    k = len(measures)
    names_a = np.repeat(np.array(measures, dtype=object), k)
    names_b = np.tile(np.array(measures, dtype=object), k)

    def comoments(batches):
        for pdf in batches:
            x = pdf[measures].to_numpy(dtype="float64", na_value=np.nan)
            m = ~np.isnan(x)
            mf = m.astype("float64")
            x0 = np.where(m, x - shift, 0.0)
            big = np.where(m, x, np.inf)
            small = np.where(m, x, -np.inf)
            amin = np.full((k, k), np.inf)
            amax = np.full((k, k), -np.inf)
            for b in range(k):
                rows = m[:, b]
                if rows.any():
                    amin[:, b] = big[rows].min(axis=0)
                    amax[:, b] = small[rows].max(axis=0)
            sa = x0.T @ mf
            yield pd.DataFrame({
                "indicator_a": names_a,
                "indicator_b": names_b,
                "n": (mf.T @ mf).ravel().round().astype("int64"),
                "sa": sa.ravel(),
                "sb": sa.T.ravel(),
                "saa": ((x0 * x0).T @ mf).ravel(),
                "sbb": ((x0 * x0).T @ mf).T.ravel(),
                "sab": (x0.T @ x0).ravel(),
                "amin": amin.ravel(), "amax": amax.ravel(),
                "bmin": amin.T.ravel(), "bmax": amax.T.ravel(),
            })

    schema = ("indicator_a string, indicator_b string, n long, sa double, sb double, saa double, sbb double, "
              "sab double, amin double, amax double, bmin double, bmax double")
    parts = panel.select(*[F.col(m).cast("double") for m in measures]).mapInPandas(comoments, schema)
    g = parts.groupBy("indicator_a", "indicator_b").agg(
        F.sum("n").alias("n"), F.sum("sa").alias("sa"), F.sum("sb").alias("sb"), F.sum("saa").alias("saa"),
        F.sum("sbb").alias("sbb"), F.sum("sab").alias("sab"), F.min("amin").alias("amin"),
        F.max("amax").alias("amax"), F.min("bmin").alias("bmin"), F.max("bmax").alias("bmax"),
    )
    n = F.col("n").cast("double")
    cov = F.col("sab") / n - (F.col("sa") / n) * (F.col("sb") / n)
    va = F.col("saa") / n - F.pow(F.col("sa") / n, 2)
    vb = F.col("sbb") / n - F.pow(F.col("sb") / n, 2)
    defined = (F.col("n") >= 2) & (F.col("amax") > F.col("amin")) & (F.col("bmax") > F.col("bmin"))
    corr = F.greatest(F.lit(-1.0), F.least(F.lit(1.0), F.try_divide(cov, F.sqrt(va * vb))))
    corr = F.when(F.col("indicator_a") == F.col("indicator_b"), F.lit(1.0)).otherwise(corr)
    return g.select("indicator_a", "indicator_b", "n", F.when(defined, corr).alias("correlation"))


def period_trend(clean_obs: DataFrame) -> DataFrame:
    return clean_obs.groupBy("indicator", "year").agg(
        F.count("value").alias("areas"), F.avg("value").alias("mean")
    )


def entity_profiles(panel: DataFrame, measures: Sequence[str] = INDICATORS) -> DataFrame:
    return panel.groupBy("iso3").agg(*[F.avg(m).alias(m) for m in measures])


def standardize_stats(df: DataFrame, measures: Sequence[str]) -> DataFrame:
    """One row: population mean and std of each measure (std 0 becomes 1)."""
    aggs = []
    for m in measures:
        aggs.append(F.avg(m).alias(f"{m}__mean"))
        aggs.append(F.when(is_constant(m), 0.0).otherwise(F.stddev_pop(m)).alias(f"{m}__std"))
    return df.agg(*aggs)


def standardize(df: DataFrame, measures: Sequence[str], stats: DataFrame | None = None,
                zero_fill: bool = False) -> DataFrame:
    """Z-scores with population statistics; NULL stays NULL unless ``zero_fill``.

    The statistics are a single row, joined to every row by a broadcast
    cross join whose size is fixed at one row.
    """
    src = df
    if zero_fill:
        src = df.select(*[c for c in df.columns if c not in measures],
                        *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in measures])
    st = stats if stats is not None else standardize_stats(src, measures)
    joined = src.crossJoin(F.broadcast(st))
    keep = [c for c in df.columns if c not in measures]
    out = []
    for m in measures:
        sd = F.col(f"{m}__std")
        sd = F.when((sd == 0) | sd.isNull(), F.lit(1.0)).otherwise(sd)
        out.append(((F.col(m) - F.col(f"{m}__mean")) / sd).alias(m))
    return joined.select(*keep, *out)


def random_holdout(panel: DataFrame, seed: int = 42, test_share: float = 0.2) -> DataFrame:
    """Seeded 80/20 split that depends only on (iso3, year) and the seed.

    A 64-bit hash of the key and seed is mapped to [0, 1); the split is stable
    under any row order, partitioning or rerun.
    """
    h = F.xxhash64(F.col("iso3"), F.col("year"), F.lit(seed)).bitwiseAND(F.lit(0x7FFFFFFFFFFFFFFF))
    u = h.cast("double") / F.lit(float(2**63))
    return panel.select("iso3", "year", F.when(u < test_share, "test").otherwise("train").alias("split"))


def missing_profile(panel: DataFrame) -> DataFrame:
    """Null count and percent per column, for columns with nulls, most missing first."""
    cols = panel.columns
    one = panel.agg(F.count(F.lit(1)).alias("_rows"), *[F.count_if(F.col(c).isNull()).alias(c) for c in cols])
    long = one.unpivot(["_rows"], cols, "column_name", "nulls").where(F.col("nulls") > 0)
    w = Window.orderBy(F.desc("nulls"), F.asc("column_name"))
    return long.select(
        "column_name",
        F.col("nulls").cast("long").alias("nulls"),
        (F.lit(100.0) * F.col("nulls") / F.col("_rows")).alias("pct"),
        F.row_number().over(w).alias("rank"),
    )


def deduplicate_rows(obs: DataFrame) -> DataFrame:
    """Distinct rows with their copy counts (NULL equals NULL, NaN equals NaN)."""
    return obs.groupBy(*obs.columns).agg(F.count(F.lit(1)).alias("copies"))


def missing_entities(clean_obs: DataFrame, sides: dict[str, DataFrame]) -> DataFrame:
    """(table, area) for every observed area absent from a side table."""
    areas = clean_obs.select("iso3").distinct()
    out = None
    for name in SIDE_TABLES:
        if name not in sides:
            continue
        missing = areas.join(sides[name].select("iso3").where(F.col("iso3").isNotNull()), "iso3", "left_anti")
        part = missing.select(F.lit(name).alias("table_name"), "iso3")
        out = part if out is None else out.unionByName(part)
    return out


def latest_snapshot(panel: DataFrame) -> DataFrame:
    """Rows at the table-wide latest year (semi join to a one-row maximum)."""
    latest = panel.agg(F.max("year").alias("year"))
    return panel.join(F.broadcast(latest), "year", "left_semi")


def entity_slice(panel: DataFrame, areas: Sequence[str]) -> DataFrame:
    """Panel rows of the requested areas; the caller checks unknown codes."""
    return panel.where(F.col("iso3").isin(list(areas)))


def unknown_areas(panel: DataFrame, areas: Sequence[str]) -> list[str]:
    """Requested codes with no panel row (the request list is small, the panel is not)."""
    requested = panel.sparkSession.createDataFrame([(a,) for a in areas], "iso3 string")
    found = requested.join(panel.select("iso3").where(F.col("iso3").isin(list(areas))).distinct(), "iso3", "left_anti")
    return sorted(r.iso3 for r in found.collect())


def top_entities(clean_obs: DataFrame, k: int = 10) -> DataFrame:
    """Per indicator, the k areas with the highest value in the latest year."""
    latest = clean_obs.agg(F.max("year").alias("year"))
    at = clean_obs.join(F.broadcast(latest), "year", "left_semi").where(F.col("value").isNotNull())
    w = Window.partitionBy("indicator").orderBy(F.desc("value"), F.asc("iso3"))
    return at.select("indicator", F.row_number().over(w).alias("rank"), "iso3", "value").where(F.col("rank") <= k)


def distinct_values(tables: dict[str, tuple[DataFrame, Sequence[str]]]) -> DataFrame:
    """(source, field, value, position): the distinct values of some columns per table.

    Numbers come in numeric order, text in code point order.  A field has few
    distinct values next to its table's rows, so numbering them is cheap.
    """
    out = None
    for source, (df, fields) in tables.items():
        for field in fields:
            place = F.row_number().over(Window.partitionBy("source", "field").orderBy(field))
            part = df.select(field).where(F.col(field).isNotNull()).distinct().select(F.lit(source).alias("source"), F.lit(field).alias("field"), field)
            part = part.select("source", "field", F.col(field).cast("string").alias("value"), place.alias("position"))
            out = part if out is None else out.unionByName(part)
    return out


def complete_cases(df: DataFrame, columns: Sequence[str] | None = None) -> DataFrame:
    """Rows without a null in the given columns, or in any column."""
    return df.dropna(subset=list(columns) if columns else None)


def modelling_table(filled: DataFrame, indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """Wide complete rows for model fitting from filled (indicator, iso3, year, value) rows.

    Adds the year scaled to 0..1, the decade, the digital workforce ratio, and
    unemployment and income one and two rows earlier in the same area.
    """
    wide = filled.groupBy("iso3", "year").agg(*[F.max(F.when(F.col("indicator") == i, F.col("value"))).alias(i) for i in indicators])
    span = filled.agg(F.min("year").alias("_first"), F.max("year").alias("_last"))
    by_year = Window.partitionBy("iso3").orderBy("year")
    lags = [F.lag(c, k).over(by_year).alias(f"{c}_lag{k}") for c in ("unemployment_rate", "gdp_per_capita") for k in (1, 2)]
    rows = wide.crossJoin(F.broadcast(span)).select(
        "iso3", "year", *indicators, F.try_divide(F.col("year") - F.col("_first"), F.col("_last") - F.col("_first")).alias("year_norm"),
        (F.floor(F.col("year") / 10) * 10).cast("int").alias("decade"),
        (F.col("internet_users") * F.col("labor_force_participation") / 100).alias("digital_workforce_ratio"), *lags,
    )
    return complete_cases(rows)
