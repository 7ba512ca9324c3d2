"""Cleaning of raw indicator deliveries into one value per (indicator, area, year).

Deliveries repeat rows, revise values later and carry NaN and NULL keys.  The
rule everywhere: drop rows without an area or year, read NaN as NULL, and per
key keep the latest delivery, ties to the larger value, a NULL value lowest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.catalog import INDICATORS
from panelcast.functions.columns import latest_ordering, nan_to_null


def usable_observations(obs: DataFrame) -> DataFrame:
    """Rows with a non-null area and year, NaN read as NULL."""
    return obs.where(F.col("iso3").isNotNull() & F.col("year").isNotNull()).withColumn(
        "value", nan_to_null(F.col("value"))
    )


def clean_observations(obs: DataFrame, keep_country: bool = False) -> DataFrame:
    """One row per (indicator, iso3, year) holding the winning delivery.

    A single grouped aggregate: map-side partial aggregation collapses repeated
    deliveries of a key before the shuffle, so a hot key costs one row per task.
    """
    order = latest_ordering("loaded_at", "value")
    aggs = [
        F.max_by("value", order).alias("value"),
        F.max("loaded_at").alias("loaded_at"),
    ]
    if keep_country:
        aggs.append(F.max_by("country", order).alias("country"))
    return usable_observations(obs).groupBy("indicator", "iso3", "year").agg(*aggs)


def assemble_panel(obs: DataFrame, indicators: Sequence[str] = INDICATORS) -> DataFrame:
    """Wide panel: one row per (iso3, year) seen in the observations.

    Deliveries are first reduced to one winner per (indicator, iso3, year)
    (partial aggregation absorbs repeated keys before the shuffle), then the
    winners are pivoted with one conditional ``max`` per indicator, a hash
    aggregate over at most one row per indicator and key.  Keys seen only for
    indicators outside the list still get a row, with every listed column NULL.
    """
    winners = clean_observations(obs)
    aggs = [F.max(F.when(F.col("indicator") == F.lit(name), F.col("value"))).alias(name) for name in indicators]
    return winners.groupBy("iso3", "year").agg(*aggs)
