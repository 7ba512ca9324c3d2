"""Lineage cuts through tables written beneath the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame

from panelcast.session import scratch_path


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` once and return a DataFrame that reads the written copy.

    The copy outlives every executor, so what follows never recomputes ``df``.
    """
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def free_name(df: DataFrame, name: str) -> str:
    """``name``, lengthened until no column of ``df`` has it."""
    taken = {c.lower() for c in df.columns}
    while name.lower() in taken:
        name += "_"
    return name
