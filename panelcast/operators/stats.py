"""Exact order statistics and global positions without one-task bottlenecks.

``percentile``/``median`` buffer every distinct value of a group in a single
aggregation buffer, and a window without a partition key sorts everything in
one task.  Here rows are range-partitioned and sorted across the cluster; a
row's rank is its position inside its partition plus the number of rows of
its group in earlier partitions.  Only a per-(partition, group) count table,
with at most partitions + groups rows, is windowed.  The sorted, tagged rows
are checkpointed to the shared checkpoint folder so every later read, and any
recomputation after an executor loss, sees the same partition layout.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from panelcast.session import checkpoint_root

_POS_BITS = 33


def _tag_positions(sorted_df: DataFrame) -> DataFrame:
    """Add ``_pid`` and ``_pos`` (position inside the partition) and checkpoint."""
    checkpoint_root(sorted_df.sparkSession)
    pid = F.spark_partition_id()
    tagged = sorted_df.select(
        "*",
        pid.alias("_pid"),
        (F.monotonically_increasing_id() - F.shiftleft(pid.cast("long"), _POS_BITS)).alias("_pos"),
    )
    return tagged.checkpoint(eager=True)


def value_positions(df: DataFrame, groups: Sequence[str], value: str) -> DataFrame:
    """Distinct values per group with the 0-based positions they take: ``first`` to ``last`` of ``n``.

    Equal values are counted before anything is sorted, so a value that most
    rows share is one row.
    """
    groups = list(groups)
    counts = df.groupBy(*groups, value).agg(F.count(F.lit(1)).alias("_cnt"))
    tagged = _tag_positions(counts.repartitionByRange(*groups, value).sortWithinPartitions(*groups, value))
    blocks = tagged.groupBy("_pid", *groups).agg(F.sum("_cnt").alias("_rows"))
    w = Window.partitionBy(*groups).orderBy("_pid")
    offsets = blocks.select(
        "_pid", *groups, (F.sum("_rows").over(w) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(Window.partitionBy(*groups)).alias("n"),
    )
    upto = F.sum("_cnt").over(Window.partitionBy("_pid", *groups).orderBy("_pos"))
    last = F.col("_before") + F.col("_upto") - 1
    return tagged.withColumn("_upto", upto).join(offsets, ["_pid", *groups]).select(
        *groups, value, (last - F.col("_cnt") + 1).alias("first"), last.alias("last"), "n"
    )


def exact_quantile(df: DataFrame, groups: Sequence[str], value: str, q: float, name: str = "quantile") -> DataFrame:
    """Linearly interpolated q-quantile per group (position q*(n-1), 0-based).

    q = 0.5 gives the median, the mean of the two middle values for even n.
    """
    groups = list(groups)
    placed = value_positions(df.where(F.col(value).isNotNull()), groups, value)
    pos = F.lit(q) * (F.col("n") - 1)
    at = lambda place: F.max(F.when((F.col("first") <= place) & (F.col("last") >= place), F.col(value)))
    agg = placed.groupBy(*groups).agg(at(F.floor(pos)).alias("_vlo"), at(F.ceil(pos)).alias("_vhi"), F.max(pos - F.floor(pos)).alias("_frac"))
    return agg.select(
        *groups, (F.col("_vlo") + (F.col("_vhi") - F.col("_vlo")) * F.col("_frac")).alias(name)
    )


def global_positions(df: DataFrame, order: Sequence[Column], name: str = "position") -> DataFrame:
    """Number rows 1..n in a total order without a single-task window.

    ``orderBy`` range-partitions and sorts; the per-partition counts (one row
    per partition, a bound fixed by the partition count) are broadcast back as
    offsets.
    """
    tagged = _tag_positions(df.orderBy(*order))
    counts = tagged.groupBy("_pid").agg(F.count(F.lit(1)).alias("_cnt"), F.min("_pos").alias("_first"))
    w = Window.orderBy("_pid")
    offsets = counts.select("_pid", "_first", (F.sum("_cnt").over(w) - F.col("_cnt")).alias("_before"))
    out = tagged.join(F.broadcast(offsets), "_pid").select(
        *[F.col(c) for c in df.columns],
        (F.col("_before") + F.col("_pos") - F.col("_first") + F.lit(1)).cast("long").alias(name),
    )
    return out
