"""Supervised rows, backtest folds and fold assignment.

The supervised set of (target, horizon) is every feature-panel row whose
target value h panel rows later in the same area exists and is non-null.
All targets and horizons are labelled in one window pass and unpivoted, so
the fold logic runs once for every (target, horizon) together.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from panelcast.catalog import HORIZONS, TARGETS
from panelcast.operators.panel import area_window


def supervised_keys(feature_panel: DataFrame, targets: Sequence[str] = TARGETS,
                    horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """(target, horizon, iso3, year, label) for every labelled row."""
    w = area_window()
    labels = [
        F.struct(F.lit(t).alias("target"), F.lit(h).alias("horizon"), F.lead(F.col(t), h).over(w).alias("label"))
        for t in targets for h in horizons
    ]
    wide = feature_panel.select("iso3", "year", F.array(*labels).alias("_l"))
    return wide.select("iso3", "year", F.inline("_l")).where(F.col("label").isNotNull()).select(
        "target", "horizon", "iso3", "year", "label"
    )


def _distinct_years(keys: DataFrame) -> DataFrame:
    years = keys.select("target", "horizon", "year").distinct()
    w = Window.partitionBy("target", "horizon").orderBy("year")
    return years.select(
        "target", "horizon", "year",
        F.row_number().over(w).alias("i"),
        F.lead("year").over(w).alias("next_year"),
        F.count(F.lit(1)).over(Window.partitionBy("target", "horizon")).alias("N"),
    )


def rolling_origin_folds(keys: DataFrame, min_train: int = 3, max_splits: int = 8) -> DataFrame:
    """Consecutive (train_end, test) year pairs from the min_train-th year; earliest max_splits."""
    y = _distinct_years(keys)
    folds = y.where((F.col("N") >= min_train + 1) & (F.col("i") >= min_train) & F.col("next_year").isNotNull())
    folds = folds.select("target", "horizon", (F.col("i") - min_train + 1).alias("fold"),
                         F.col("year").alias("train_end_year"), F.col("next_year").alias("test_year"))
    return folds.where(F.col("fold") <= max_splits).select(
        "target", "horizon", F.col("fold").cast("int").alias("fold"), "train_end_year", "test_year"
    )


def chronological_holdout(keys: DataFrame, train_ratio: float = 0.6) -> DataFrame:
    y = _distinct_years(keys).where(F.col("N") >= 2)
    n_train = F.greatest(F.lit(1), F.floor(F.col("N") * F.lit(train_ratio)))
    n_train = F.when(n_train >= F.col("N"), F.col("N") - 1).otherwise(n_train)
    return y.select("target", "horizon", "year", F.when(F.col("i") <= n_train, "train").otherwise("test").alias("role"))


def fold_assignment(keys: DataFrame, folds: DataFrame, min_train_rows: int = 10,
                    extra: Sequence[str] = ()) -> DataFrame:
    """Train/test role of every supervised row in every fold; small folds dropped.

    ``folds`` has at most targets x horizons x max_splits rows, so it is
    broadcast; the theta condition runs map-side on the supervised rows.
    """
    k = keys.alias("k")
    f = folds.select(F.col("target").alias("f_target"), F.col("horizon").alias("f_horizon"), "fold",
                     "train_end_year", "test_year")
    j = k.join(
        F.broadcast(f),
        (F.col("target") == F.col("f_target")) & (F.col("horizon") == F.col("f_horizon"))
        & ((F.col("year") <= F.col("train_end_year")) | (F.col("year") == F.col("test_year"))),
    ).select(
        "target", "horizon", "fold", "iso3", "year",
        F.when(F.col("year") == F.col("test_year"), "test").otherwise("train").alias("role"),
        *extra,
    )
    sizes = j.groupBy("target", "horizon", "fold").agg(
        F.count_if(F.col("role") == "train").alias("n_train"), F.count_if(F.col("role") == "test").alias("n_test")
    )
    ok = sizes.where((F.col("n_test") > 0) & (F.col("n_train") >= min_train_rows)).select("target", "horizon", "fold")
    return j.join(F.broadcast(ok), ["target", "horizon", "fold"], "left_semi")


def countable_rows(panel: DataFrame, targets: Sequence[str] = TARGETS, horizons: Sequence[int] = HORIZONS) -> DataFrame:
    """(target, horizon, iso3, year) of the rows that get a label once gaps are filled.

    Such a row has another one ``horizon`` rows later, and its area has a value of the target in some year.
    """
    w = area_window()
    whole = Window.partitionBy("iso3")
    pairs = [
        F.struct(F.lit(t).alias("target"), F.lit(h).alias("horizon"), (F.lead("year", h).over(w).isNotNull() & F.max(t).over(whole).isNotNull()).alias("counts"))
        for t in targets for h in horizons
    ]
    return panel.select("iso3", "year", F.array(*pairs).alias("_p")).select("iso3", "year", F.inline("_p")).where("counts").select(
        "target", "horizon", "iso3", "year"
    )


def backtest_splits(rows: DataFrame, min_train: int = 3, max_splits: int = 8, train_ratio: float = 0.6, min_train_rows: int = 10) -> DataFrame:
    """The train and test years that each target and horizon is scored on.

    Rolling folds need more than ``min_train`` years, for horizons of 20 and
    more six; with fewer years, the first ``train_ratio`` of them train and all
    others test.  ``used`` says whether a split has enough rows to train on.
    Only counts per year enter the windows.
    """
    years = rows.groupBy("target", "horizon", "year").agg(F.count(F.lit(1)).alias("n"))
    pair = Window.partitionBy("target", "horizon")
    w = pair.orderBy("year")
    y = years.select(
        "target", "horizon", "year", F.row_number().over(w).alias("i"), F.count(F.lit(1)).over(pair).alias("N"),
        F.sum("n").over(w).alias("train_rows"), F.sum("n").over(pair).alias("rows"), F.max("year").over(pair).alias("last_year"),
        F.lead("year").over(w).alias("test_year"), F.lead("n").over(w).alias("next_rows"),
    )
    holdout = F.col("N") <= F.when(F.col("horizon") >= 20, 5).otherwise(min_train)
    chosen = F.when(holdout, F.col("i") == F.greatest(F.lit(1), F.floor(F.lit(train_ratio) * F.col("N")))).otherwise(
        F.col("i").between(min_train, min_train + max_splits - 1)
    )
    return y.where(chosen & F.col("test_year").isNotNull()).select(
        "target", "horizon", F.when(holdout, 1).otherwise(F.col("i") - min_train + 1).alias("split"),
        F.when(holdout, "holdout").otherwise("rolling").alias("mode"), F.col("year").alias("train_end_year"), "test_year",
        F.when(holdout, F.col("last_year")).otherwise(F.col("test_year")).alias("test_end_year"), "train_rows",
        F.when(holdout, F.col("rows") - F.col("train_rows")).otherwise(F.col("next_rows")).alias("test_rows"),
        (F.col("train_rows") >= min_train_rows).alias("used"),
    )


def leakage_audit(feature_panel: DataFrame, clean_obs: DataFrame, min_clean_rows: int = 10) -> DataFrame:
    """Training rows per fold that know more than could be known in the test year.

    ``late_labels`` come from after the test year.  ``backfilled`` rows stand
    before their area's first observation of the target, so that the panel
    holds a later value there.
    """
    w = area_window()
    marks = [
        F.struct(F.lit(t).alias("target"), F.lit(h).alias("horizon"), F.lead(t, h).over(w).alias("label"), F.lead("year", h).over(w).alias("label_year"))
        for t in TARGETS for h in HORIZONS
    ]
    # At most one entry per target, so that the first years travel with the few rows of the panel and not with those of every fold.
    first = clean_obs.where(F.col("value").isNotNull() & F.col("indicator").isin(*TARGETS)).groupBy("iso3", "indicator").agg(F.min("year").alias("year"))
    first = first.groupBy("iso3").agg(F.map_from_entries(F.collect_list(F.struct("indicator", "year"))).alias("first"))
    rows = feature_panel.select("iso3", "year", F.array(*marks).alias("marks")).join(first, "iso3", "left")
    keys = rows.select("iso3", "year", "first", F.inline("marks")).where("label IS NOT NULL").withColumn("first_year", F.col("first")[F.col("target")])
    folds = rolling_origin_folds(keys)
    train = fold_assignment(keys, folds, extra=("label_year", "first_year")).where("role = 'train'")
    # Bounded by targets x horizons x folds.
    train = train.join(F.broadcast(folds.select("target", "horizon", "fold", "test_year")), ["target", "horizon", "fold"])
    late = F.col("label_year") > F.col("test_year")
    early = F.coalesce(F.col("first_year") > F.col("year"), F.lit(True))
    counted = train.groupBy("target", "horizon", "fold", "test_year").agg(
        F.count(F.lit(1)).alias("train_rows"), F.count_if(late).alias("late_labels"), F.count_if(early).alias("backfilled"),
        F.count_if(~late & ~early).alias("clean_rows"),
    )
    return counted.withColumn("usable", F.col("clean_rows") >= min_clean_rows)
