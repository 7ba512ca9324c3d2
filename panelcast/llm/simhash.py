"""Near-duplicate documents by SimHash fingerprints and tiled exact comparison.

Each text becomes a 64-bit fingerprint.  Distinct fingerprints that agree on
one of ``radius + 1`` bit bands meet in a cell; two fingerprints within the
radius always share a band, so no link is lost.  Inside a cell they are sorted
by population count and compared tile by tile with exclusive-or and bit
counts; tile pairs whose population counts differ by more than the radius are
skipped, since such fingerprints differ in more bits than that.  A cell too
large for one task is split into pairs of tiles, each compared in its own
task.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import free_name, stored
from panelcast.llm.words import as_bytes
from panelcast.operators.components import connected_components, spanning_links
from panelcast.session import ship_package

SHINGLE_WORDS = 4
HASH_SEED = 42
RADIUS = 4
CELL_ROWS = 1 << 16
TILE = 1024


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """SimHash of the lower-cased (A-Z) text, as a signed 64-bit integer.

    Fewer words than a shingle make one shingle; no word gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    edges = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = [0, *edges[:-1].tolist()]
    ends = (edges[shingle_words - 1 :] - 1).tolist() or [len(joined)]
    digest = xxhash.xxh64_digest
    hashes = b"".join([digest(joined[a:b], HASH_SEED) for a, b in zip(starts, ends)])
    bits = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 19):
        block = np.frombuffer(hashes[at : at + (1 << 19)], np.uint8).reshape(-1, 8)
        bits += np.unpackbits(block, axis=1).sum(axis=0, dtype=np.int64)
    return int.from_bytes(np.packbits(bits * 2 > len(ends)).tobytes(), "big", signed=True)


def fingerprints(docs: DataFrame, id_col: str, text_col: str, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """(id, text_hash, fingerprint) per row; a null text counts as empty."""
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"),
        F.col(text_col).cast("binary").alias("text"),
    )

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            prints = [fingerprint(t, shingle_words) for t in as_bytes(batch.column("text"))]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), batch.column("text_hash"), pa.array(prints, pa.int64())],
                ["id", "text_hash", "fingerprint"],
            )

    return rows.mapInArrow(run, "id long, text_hash long, fingerprint long")


def tile_links(prints: np.ndarray, radius: int) -> tuple[np.ndarray, np.ndarray]:
    """Links that connect all fingerprints within ``radius`` bits, directly or in steps."""
    bits = prints.view(np.uint64)
    counts = np.bitwise_count(bits)
    order = np.argsort(counts, kind="stable")
    prints, bits, counts = prints[order], bits[order], counts[order].astype(np.int64)
    a, b = [], []
    for i in range(0, len(bits), TILE):
        rows = bits[i : i + TILE, None]
        beyond = np.searchsorted(counts, counts[min(i + TILE, len(bits)) - 1] + radius, "right")
        for j in range(i, beyond, TILE):
            x, y = np.nonzero(np.bitwise_count(rows ^ bits[None, j : min(j + TILE, beyond)]) <= radius)
            x, y = x + i, y + j
            links = spanning_links(prints[x[x < y]], prints[y[x < y]])
            a.append(links[0])
            b.append(links[1])
    return spanning_links(np.concatenate(a), np.concatenate(b))


def near_links(prints: DataFrame, radius: int = RADIUS, cell_rows: int = CELL_ROWS) -> DataFrame:
    """(node, root) links between distinct fingerprints within ``radius`` bits.

    ``prints`` has one long column, fingerprint, without repeats.  The links of
    a cell form a spanning forest, never all pairs.
    """
    ship_package(prints.sparkSession)
    edges = [round(64 * i / (radius + 1)) for i in range(radius + 2)]
    bands = [
        F.shiftrightunsigned("fingerprint", lo).bitwiseAND(F.lit((1 << (hi - lo)) - 1)) + F.lit(i << 54)
        for i, (lo, hi) in enumerate(zip(edges, edges[1:]))
    ]
    cells = prints.select("fingerprint", F.explode(F.array(*bands)).alias("cell"))
    # At most (radius + 1) * 2**(64 / (radius + 1)) cells exist, whatever the data.
    large = cells.groupBy("cell").count().where(F.col("count") > cell_rows)
    slices = F.ceil(F.col("count") / cell_rows)
    cells = cells.join(F.broadcast(large.select("cell", slices.alias("slices"))), "cell", "left")
    ones = F.expr("bit_count(fingerprint)")
    own = ones * F.col("slices") + F.pmod(F.xxhash64("fingerprint"), F.col("slices"))
    partner = F.sequence(
        F.greatest(F.lit(0), ones - radius) * F.col("slices"), (ones + radius + 1) * F.col("slices") - 1
    )
    single = cells.where("slices is null").select("cell", F.lit(0).cast("long").alias("low"), F.lit(0).cast("long").alias("high"), "fingerprint")
    split = (
        cells.where("slices is not null").select("cell", own.alias("own"), F.explode(partner).alias("other"), "fingerprint")
        .select("cell", F.least("own", "other").alias("low"), F.greatest("own", "other").alias("high"), "fingerprint")
    )
    task = F.xxhash64("cell", "low", "high").alias("task")

    def run(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[np.ndarray] = []
        last = None
        for frame in frames:
            tasks, values = frame["task"].to_numpy(), frame["fingerprint"].to_numpy()
            cuts = np.flatnonzero(tasks[1:] != tasks[:-1]) + 1
            found = []
            for at, part in zip([0, *cuts.tolist()], np.split(values, cuts)):
                if len(part) and tasks[at] != last:
                    found.append(_linked(held, radius))
                    held, last = [], tasks[at]
                held.append(part)
            yield _frame(found)
        yield _frame([_linked(held, radius)])

    return (
        single.unionByName(split).select(task, "fingerprint").repartition("task").sortWithinPartitions("task")
        .mapInPandas(run, "node long, root long")
    )


def _linked(parts: list[np.ndarray], radius: int) -> tuple[np.ndarray, np.ndarray]:
    values = np.concatenate(parts) if parts else np.zeros(0, np.int64)
    return tile_links(values, radius) if len(values) > 1 else (values[:0], values[:0])


def _frame(found: list[tuple[np.ndarray, np.ndarray]]) -> pd.DataFrame:
    none = np.zeros(0, np.int64)
    return pd.DataFrame({
        "node": np.concatenate([none, *(x[0] for x in found)]), "root": np.concatenate([none, *(x[1] for x in found)])
    })


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, radius: int = RADIUS,
) -> DataFrame:
    """(id, text_hash, fingerprint, component_id, kept) per row of ``docs``.

    ``component_id`` is the smallest id reachable over links of at most
    ``radius`` differing bits.  ``kept`` marks the component's representative:
    the row with the smallest id, null ids last, then the smallest text hash.
    Repeated rows are all marked.  Null and empty texts have fingerprint 0 and
    link like any other.  An empty table gives an empty result.
    """
    prints = stored(fingerprints(docs, id_col, text_col, shingle_words), "fingerprints")
    first = F.struct(F.col("id").isNull().alias("no_id"), "id", "text_hash")
    distinct = stored(prints.groupBy("fingerprint").agg(F.min(first).alias("first")), "distinct-fingerprints")
    roots = connected_components(near_links(distinct.select("fingerprint"), radius))
    members = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left").select(
        "fingerprint", "first", F.coalesce("root", "fingerprint").alias("root")
    )
    chosen = members.groupBy("root").agg(F.min("first").alias("chosen"))
    classes = members.join(chosen, "root").select("fingerprint", "chosen")
    return prints.join(classes, "fingerprint").select(
        F.col("id").alias(id_col), "text_hash", "fingerprint", F.col("chosen.id").alias("component_id"),
        (F.col("id").eqNullSafe(F.col("chosen.id")) & (F.col("text_hash") == F.col("chosen.text_hash"))).alias("kept"),
    )


def drop_near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The rows of ``docs`` with one representative per near-duplicate component."""
    kept_id, kept_hash, own_hash = (free_name(docs, c) for c in ("_kept_id", "_kept_hash", "_own_hash"))
    kept = near_duplicates(docs, id_col, text_col).where("kept").select(
        F.col(id_col).alias(kept_id), F.col("text_hash").alias(kept_hash)
    ).distinct()
    keyed = docs.withColumn(own_hash, F.xxhash64(text_col))
    same = F.col(id_col).cast("long").eqNullSafe(F.col(kept_id)) & (F.col(own_hash) == F.col(kept_hash))
    return keyed.join(kept, same, "left_semi").dropDuplicates([id_col, own_hash]).drop(own_hash)
