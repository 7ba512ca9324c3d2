"""Connected components of a link table, by DataFrame joins."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import scratch_path
from panelcast.sources.files import written


def spanning_links(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Replace links by one link from each non-minimal node to its component's smallest node."""
    nodes, ends = np.unique(np.concatenate([a, b]), return_inverse=True)
    left, right = ends[: len(a)], ends[len(a) :]
    root = np.arange(len(nodes))
    while True:
        low, high = np.minimum(root[left], root[right]), np.maximum(root[left], root[right])
        if np.array_equal(low, high):
            break
        np.minimum.at(root, high, low)
        while not np.array_equal(root, root[root]):
            root = root[root]
    other = root != np.arange(len(nodes))
    return nodes[other], nodes[root[other]]


def connected_components(links: DataFrame) -> DataFrame:
    """(node, root) for every linked node; root is the smallest node reachable.

    ``links`` has two long columns, node and root.  Alternating star steps
    link every node to the smallest node among its neighbours until each
    component is one star.  Only minima are aggregated, so a hub costs one row
    per task, and no component is gathered anywhere.
    """
    spark = links.sparkSession
    stars = written(links.where("node <> root").distinct(), scratch_path(spark, "links"))
    state = None
    while True:
        stars = written(_small_star(_large_star(stars)), scratch_path(spark, "stars"))
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("node", "root").cast("decimal(38,0)"))).first()
        if seen == state:
            return stars
        state = seen


def _large_star(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("root").alias("node"), F.col("node").alias("root")))
    least = both.groupBy("node").agg(F.min("root").alias("least"))
    least = least.select("node", F.least("node", "least").alias("least"))
    return (
        both.join(least, "node").where("root > node")
        .select(F.col("root").alias("node"), F.col("least").alias("root")).distinct()
    )


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("node", "root").alias("node"), F.least("node", "root").alias("root"))
    least = down.groupBy("node").agg(F.min("root").alias("least"))
    others = down.join(least, "node").where("root <> least").select(F.col("root").alias("node"), F.col("least").alias("root"))
    return least.select("node", F.col("least").alias("root")).unionByName(others).distinct()
