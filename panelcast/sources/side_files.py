"""Side tables delivered as CSV files, read by their header."""

from __future__ import annotations

import logging
from collections.abc import Sequence
from functools import reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from panelcast.catalog import SIDE_TABLES
from panelcast.sources.files import CSV_READ_OPTIONS

log = logging.getLogger(__name__)

KEYS = ("iso3", "year")
LONG = "table_name string, country string, iso3 string, year int, measure string, value double"


def _delivered(spark: SparkSession, path: str, keys: Sequence[str]) -> DataFrame | None:
    """The delivery with every column as text, or None where it cannot be used."""
    try:
        rows = spark.read.options(**CSV_READ_OPTIONS, enforceSchema="false").csv(path)
    except AnalysisException as error:
        if error.getCondition() != "PATH_NOT_FOUND":
            raise
        log.warning("%s passed over: there is no such file", path)
        return None
    missing = [k for k in keys if k not in rows.columns]
    if missing:
        log.warning("%s passed over: no column %s", path, ", ".join(missing))
        return None
    return rows


def load_side_files(spark: SparkSession, folder: str, tables: Sequence[str] = tuple(SIDE_TABLES), keys: Sequence[str] = KEYS) -> DataFrame:
    """One row per line and measure of the CSV deliveries ``folder/<table>``.

    The header decides which column is which; every column but country and the
    keys is a measure.  Repeated lines and null values stay.  A delivery that is
    missing or lacks a key column gives no rows and a log entry.  Text that is
    no number gives a null value.
    """
    parts = []
    for table in tables:
        rows = _delivered(spark, f"{folder.rstrip('/')}/{table}", keys)
        if rows is None:
            continue
        measures = [c for c in rows.columns if c not in ("country", *keys)]
        pairs = [F.struct(F.lit(m).alias("measure"), F.col(f"`{m}`").try_cast("double").alias("value")) for m in measures]
        if pairs:
            country = F.col("country") if "country" in rows.columns else F.lit(None).cast("string")
            parts.append(rows.select(
                F.lit(table).alias("table_name"), country.alias("country"), "iso3", F.col("year").try_cast("int").alias("year"), F.inline(F.array(*pairs)),
            ))
    return reduce(DataFrame.unionByName, parts) if parts else spark.createDataFrame([], LONG)
