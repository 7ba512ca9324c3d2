"""Contract checks of the side tables: columns, null keys, ranges, year span, unique keys."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.catalog import SIDE_TABLES

# Allowed value range per side table and the measures it applies to.
RANGE_RULES = {
    "automation_risk": (0.0, 1.0, ("automation_risk",)),
    "remote_work_trends": (0.0, 100.0, SIDE_TABLES["remote_work_trends"]),
    "ai_adoption_index": (0.0, 100.0, ("ai_adoption_index",)),
    "skills_gap": (0.0, 100.0, ("skills_gap_index",)),
}

SPAN = (2015, 2024)
RULES = ("columns", "null_key", "range", "span", "unique_key")


def side_table_checks(name: str, table: DataFrame, present_columns: Sequence[str]) -> DataFrame:
    """One row per rule for one side table, computed in two small aggregates."""
    required = ("country", "iso3", "year", *SIDE_TABLES[name])
    missing_cols = sum(1 for c in required if c not in present_columns)
    lo, hi, measures = RANGE_RULES[name]
    out_of_range = None
    for m in measures:
        bad = F.count_if(F.col(m).isNotNull() & ((F.col(m) < lo) | (F.col(m) > hi)))
        out_of_range = bad if out_of_range is None else out_of_range + bad
    one = table.agg(
        F.count_if(F.col("iso3").isNull() | F.col("year").isNull()).alias("null_key"),
        out_of_range.alias("range"),
        F.count_if(F.col("year").isNotNull() & ((F.col("year") < SPAN[0]) | (F.col("year") > SPAN[1]))).alias("span"),
    )
    dup = table.groupBy("iso3", "year").agg(F.count(F.lit(1)).alias("c")).agg(F.count_if(F.col("c") > 1).alias("unique_key"))
    both = one.crossJoin(dup).select(F.lit(missing_cols).cast("long").alias("columns"), "*")
    long = both.unpivot([], list(RULES), "rule", "violations")
    return long.select(
        F.lit(name).alias("table_name"), "rule", F.col("violations").cast("long").alias("violations"),
        (F.col("violations") == 0).alias("passed"),
    )


def external_table_checks(tables: Mapping[str, DataFrame], present: Mapping[str, Sequence[str]]) -> DataFrame:
    out = None
    for name in SIDE_TABLES:
        part = side_table_checks(name, tables[name], present[name])
        out = part if out is None else out.unionByName(part)
    return out


class ContractViolation(RuntimeError):
    """Raised after the check results are written when any rule failed."""
