"""Removal of word passages that already stand earlier in the corpus.

Every window of ``window_words`` consecutive words gets a Rabin-Karp hash, and
Spark brings equal windows together.  Neighbouring windows travel as one row:
they share an anchor, the least hash among the shorter word runs inside them,
so equal windows always meet at the same anchor, and each window adds its own
64-bit hash.  Millions of different windows can share one anchor, around a very
common word run, so the anchor adds nothing there and a shorter hash would take
unique text for a repeat.  As the window hash alone decides, 32 bits of the
anchor are enough to meet at; they share a column with the text hash.  The earliest window stays, later ones are marked,
and marked windows of a document merge into maximal removal intervals.

Repeats inside one group of documents are settled before the shuffle, so a
passage that many documents share costs one row per group of documents.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import Words, as_bytes, groups, mix, rolling
from panelcast.session import ship_package

WINDOW_WORDS = 20
RUN_WINDOWS = 31
_LAST_ID = (1 << 63) - 1
_HALF = 1 << 31

_WINDOWS = "meet long, id long, start int, keys binary, repeated int"
_REPEATS = "id long, text_hash int, start int, repeated int"


def _anchors(hashes: np.ndarray, begins: np.ndarray, window_words: int) -> np.ndarray:
    """Least hash among the runs of two fifths of the window's length inside each window."""
    part = max(1, window_words * 2 // 5)
    inner = rolling(hashes, part)
    least = inner[begins]
    for shift in range(1, window_words - part + 1):
        np.minimum(least, inner[begins + shift], out=least)
    return least


def _runs(same: np.ndarray) -> np.ndarray:
    """First index of each run, where ``same[i]`` joins i+1 to i; runs hold at most RUN_WINDOWS."""
    begin = np.flatnonzero(np.concatenate(([True], ~same)))
    place = np.arange(len(same) + 1) - np.repeat(begin, np.diff(np.append(begin, len(same) + 1)))
    return np.flatnonzero(place % RUN_WINDOWS == 0)


def _window_rows(batch: pa.RecordBatch, window_words: int) -> pa.RecordBatch:
    """Rows of windows for the shuffle, and rows of repeats already known in this group."""
    ids = batch.column("id").fill_null(_LAST_ID).to_numpy(zero_copy_only=False)
    text_hash = batch.column("text_hash").to_numpy(zero_copy_only=False)
    order = np.lexsort((text_hash, ids))
    ids, text_hash, texts = ids[order], text_hash[order], as_bytes(batch.column("text"))
    # Equal rows are one document: only the first of them takes part.
    once = np.concatenate(([True], (ids[1:] != ids[:-1]) | (text_hash[1:] != text_hash[:-1])))
    ids, text_hash = ids[once], text_hash[once]
    words = Words([texts[i] for i in order[once]])
    begins, hashes = words.windows(window_words)
    if not len(begins):
        return _row_batch(np.zeros(0, np.uint64), *(np.zeros(0, np.int64) for _ in range(3)), [], np.zeros(0, np.int64))
    owner = words.text_of_word()[begins]
    anchors = _anchors(words.hashes, begins, window_words)
    first = np.zeros(len(begins), bool)
    first[np.unique(hashes, return_index=True)[1]] = True
    joined = (np.diff(begins) == 1) & (owner[1:] == owner[:-1]) & (first[1:] == first[:-1])
    run = _runs(joined & ((anchors[1:] == anchors[:-1]) | ~first[1:]))
    sizes = np.diff(np.append(run, len(begins)))
    fresh = first[run]
    keys = hashes.astype("<u8").tobytes()
    blobs = [keys[8 * a : 8 * (a + n)] if f else b"" for a, n, f in zip(run.tolist(), sizes.tolist(), fresh.tolist())]
    doc = owner[run]
    spread = mix(ids[doc].astype(np.uint64))
    return _row_batch(
        np.where(fresh, anchors[run], spread), ids[doc], text_hash[doc], begins[run] - words.first[doc], blobs,
        np.where(fresh, 0, (1 << sizes) - 1),
    )


def _row_batch(anchor, ids, text_hash, start, keys, repeated) -> pa.RecordBatch:
    meet = (anchor >> np.uint64(32) << np.uint64(32)).view(np.int64) + (text_hash.astype(np.int64) + _HALF)
    return pa.RecordBatch.from_arrays(
        [
            pa.array(meet, pa.int64()), pa.array(ids, pa.int64()),
            pa.array(start.astype(np.int32)), pa.array(keys, pa.binary()), pa.array(repeated.astype(np.int32)),
        ],
        ["meet", "id", "start", "keys", "repeated"],
    )


def _mark_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Rows sorted by anchor, then document order; marks each window seen before under its anchor."""
    last, seen = None, np.zeros(0, "<u8")
    for batch in batches:
        if not batch.num_rows:
            continue
        meet = batch.column("meet").to_numpy()
        anchor, text_hash = meet >> 32, ((meet & (2 * _HALF - 1)) - _HALF).astype(np.int32)
        blobs = batch.column("keys").to_pylist()
        repeated = batch.column("repeated").to_numpy().copy()
        sizes = np.fromiter((len(b) // 8 for b in blobs), np.int64, len(blobs))
        keys = np.frombuffer(b"".join(blobs), "<u8")
        row = np.repeat(np.arange(len(blobs)), sizes)
        place = np.arange(len(keys)) - np.repeat(np.cumsum(sizes) - sizes, sizes)
        again = np.ones(len(keys), bool)
        again[np.unique(keys, return_index=True)[1]] = False
        if anchor[0] == last:
            again |= (anchor[row] == last) & np.isin(keys, seen)
        tail = keys[anchor[row] == anchor[-1]]
        seen = np.union1d(seen, tail) if anchor[-1] == last else np.unique(tail)
        last = anchor[-1]
        np.bitwise_or.at(repeated, row[again], (1 << place[again]).astype(np.int32))
        yield pa.RecordBatch.from_arrays(
            [batch.column("id"), pa.array(text_hash), batch.column("start"), pa.array(repeated)],
            ["id", "text_hash", "start", "repeated"],
        ).filter(pa.array(repeated != 0))


def removal_intervals(starts: np.ndarray, masks: np.ndarray, window_words: int) -> list[tuple[int, int]]:
    """Merge marked windows into maximal [begin, end) word intervals."""
    places = np.arange(RUN_WINDOWS)
    marked = np.unique((starts[:, None] + places)[(masks[:, None] >> places) & 1 == 1])
    if not len(marked):
        return []
    gap = np.flatnonzero(np.diff(marked) > window_words)
    begins = marked[np.concatenate(([0], gap + 1))]
    ends = marked[np.append(gap, len(marked) - 1)] + window_words
    return list(zip(begins.tolist(), ends.tolist()))


def remove_repeated_passages(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window_words: int = WINDOW_WORDS,
) -> DataFrame:
    """(id, n_words, removed, kept_text) per row of ``docs``.

    A window repeats when the same words start earlier: in a document with a
    smaller id, or at an earlier word of the same document.  ``removed`` lists
    the maximal [begin, end) word intervals that repeated windows cover, and
    ``kept_text`` joins the other words by one space.  Null ids come last.
    Rows equal in id and text are one document and get the same result; rows
    that share only the id are ordered by text hash.  Null texts have no words.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.hash(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text")
    )

    def windows(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            yield _window_rows(batch, window_words)

    anchor = F.shiftright("meet", 32)
    repeats = (
        rows.mapInArrow(windows, _WINDOWS).repartition(anchor)
        .sortWithinPartitions(anchor, "id", "meet", "start").mapInArrow(_mark_repeats, _REPEATS)
        .groupBy("id", "text_hash").agg(F.collect_list("start").alias("starts"), F.collect_list("repeated").alias("masks"))
    )
    keyed = rows.select(F.coalesce("id", F.lit(_LAST_ID)).alias("id"), "text_hash", "text", F.col("id").isNull().alias("no_id"))

    def cut(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text"):
            counts, intervals, kept = [], [], []
            for text, starts, masks in zip(as_bytes(batch.column("text")), batch.column("starts").to_pylist(), batch.column("masks").to_pylist()):
                words = text.split()
                found = removal_intervals(np.array(starts, np.int64), np.array(masks, np.int64), window_words) if starts else []
                counts.append(len(words))
                intervals.append([{"begin": a, "end": b} for a, b in found])
                for a, b in reversed(found):
                    del words[a:b]
                kept.append(b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [
                    batch.column("id"), pa.array(counts, pa.int64()),
                    pa.array(intervals, pa.list_(pa.struct([("begin", pa.int64()), ("end", pa.int64())]))), pa.array(kept, pa.binary()),
                ],
                ["id", "n_words", "removed", "kept"],
            )

    joined = keyed.join(repeats, ["id", "text_hash"], "left").select(
        F.when(~F.col("no_id"), F.col("id")).alias("id"), "text", "starts", "masks"
    )
    return joined.mapInArrow(cut, "id long, n_words long, removed array<struct<begin:long,end:long>>, kept binary").select(
        F.col("id").alias(id_col), "n_words", "removed", F.col("kept").cast("string").alias("kept_text")
    )
