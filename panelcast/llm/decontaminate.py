"""Documents that contain benchmark passages, found by spaced-seed hashing.

A mask picks some positions of a short word span and ignores the others, so a
changed word at an ignored position leaves the hash equal.  Equal hashes of a
benchmark item and a document align the two; around the hit, words are compared
one by one, and an overlap needs a long enough stretch with four fifths equal words.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import Words, groups, mix
from panelcast.session import ship_package

#: Masks by the least number of words of an item; 1: the word counts, 0: it is ignored.
#: Wherever the changed words of an overlap stand, one of the masks fits between them.
MASKS = {
    5: ("1111", "11101", "11011", "10111"),
    6: ("11111", "111011", "101111", "111101", "110111"),
    10: ("11111", "111011", "11010011"),
    13: ("11110111", "11101001011", "110011111", "111010001011", "110100101011", "111011101", "1111111"),
}
MIN_ITEM_WORDS = 5
OVERLAP_WORDS = 13
MIN_MATCH = 0.8
BLOCK_WORDS = 2_000_000
FILTER_BITS = 22

_FOLD = bytes(ord(c.lower()) if (c := chr(b)).isalnum() or b > 127 else 32 for b in range(128)) + bytes(range(128, 256))


def folded(text: str | bytes | None) -> bytes:
    """Lower-cased ASCII letters, and ASCII punctuation as spaces."""
    return (text.encode("utf-8", "replace") if isinstance(text, str) else text or b"").translate(_FOLD)


@dataclass
class Seeds:
    """Hashes of a block of benchmark items, sorted, with the item and word each stands for."""

    item_ids: list
    words: list[np.ndarray]
    masks: list[tuple[int, ...]]
    keys: np.ndarray
    items: np.ndarray
    places: np.ndarray
    known: np.ndarray


def seed_hashes(hashes: np.ndarray, mask: tuple[int, ...]) -> np.ndarray:
    """Hash of the counting positions of ``mask`` laid at every word."""
    size = len(hashes) - mask[-1]
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.full(size, len(mask) * 131 + mask[-1], np.uint64)
    for place in mask:
        total = total * np.uint64(0x9E3779B97F4A7C15) + hashes[place : place + size]
    return mix(total)


def build_seeds(items: list[tuple[object, str | None]]) -> Seeds:
    """Items below MIN_ITEM_WORDS are not searched."""
    places_of = {n: [tuple(i for i, c in enumerate(m) if c == "1") for m in masks] for n, masks in MASKS.items()}
    words = [Words([folded(text)]).hashes for _, text in items]
    laid = [places_of[max(n for n in MASKS if n <= len(w))] if len(w) >= MIN_ITEM_WORDS else [] for w in words]
    masks = list(dict.fromkeys(mask for own in laid for mask in own))
    keys, owners, places = [np.zeros(0, np.uint64)], [np.zeros(0, np.int64)], [np.zeros(0, np.int64)]
    for i, w in enumerate(words):
        for mask in laid[i]:
            found = seed_hashes(w, mask)
            keys.append(found)
            owners.append(np.full(len(found), i))
            places.append(np.arange(len(found)))
    key = np.concatenate(keys)
    order = np.argsort(key, kind="stable")
    known = np.zeros(1 << FILTER_BITS, bool)
    known[key >> np.uint64(64 - FILTER_BITS)] = True
    return Seeds([i for i, _ in items], words, masks, key[order], np.concatenate(owners)[order], np.concatenate(places)[order], known)


def best_stretch(same: np.ndarray) -> tuple[int, int]:
    """[begin, end) of the stretch that gains most when a match adds 1 and a mismatch costs 4.

    At that price any stretch that gains has at least four fifths matches.
    """
    total = np.concatenate(([0], np.cumsum(np.where(same, 1, -4))))
    gain = total - np.minimum.accumulate(total)
    end = int(np.argmax(gain))
    return int(np.argmin(total[: end + 1])), end


def longest_stretch(same: np.ndarray) -> tuple[int, int]:
    """[begin, end) of the longest stretch with at least four fifths matches."""
    total = np.concatenate(([0], np.cumsum(np.where(same, 1, -4))))
    begins = np.searchsorted(-np.minimum.accumulate(total), -total)
    end = int(np.argmax(np.arange(len(total)) - begins))
    return int(begins[end]), end


def find_overlaps(texts: list[bytes], seeds: Seeds) -> list[tuple[int, int, int, int, int]]:
    """(text, item, first word, words, equal words) of the best overlap of each text and item."""
    words = Words(texts)
    ends = words.first + words.counts
    aligned: set[tuple[int, int, int]] = set()
    for mask in seeds.masks:
        found = seed_hashes(words.hashes, mask)
        at = np.flatnonzero(seeds.known[found >> np.uint64(64 - FILTER_BITS)])
        low, high = (np.searchsorted(seeds.keys, found[at], side) for side in ("left", "right"))
        hit = high > low
        at, low, number = at[hit], low[hit], (high - low)[hit]
        entry = np.arange(number.sum()) - np.repeat(np.cumsum(number) - number, number) + np.repeat(low, number)
        at = np.repeat(at, number)
        text = np.searchsorted(ends, at, "right")
        aligned.update(zip(text.tolist(), seeds.items[entry].tolist(), (at - seeds.places[entry]).tolist()))
    best: dict[tuple[int, int], tuple[int, int, int]] = {}
    for text, item, shift in aligned:
        theirs = seeds.words[item]
        begin, end = max(shift, int(words.first[text])), min(shift + len(theirs), int(ends[text]))
        same = words.hashes[begin:end] == theirs[begin - shift : end - shift]
        # The best stretch names the place more closely, but leaves out words beyond a change near its ends.
        for stretch in (best_stretch, longest_stretch):
            a, b = stretch(same)
            equal = int(same[a:b].sum())
            if equal >= MIN_MATCH * min(OVERLAP_WORDS, len(theirs)) and b - a >= min(OVERLAP_WORDS, MIN_MATCH * len(theirs)):
                key, value = (text, item), (equal, b - a, begin + a - int(words.first[text]))
                best[key] = max(best.get(key, value), value)
                break
    return [(t, i, place, size, equal) for (t, i), (equal, size, place) in sorted(best.items())]


def _blocks(benchmark: DataFrame, id_col: str, text_col: str) -> Iterator[Seeds]:
    """The benchmark in blocks of bounded size, so that any number of items can be searched."""
    block, size = [], 0
    for row in benchmark.select(F.col(id_col).alias("i"), F.col(text_col).alias("t")).toLocalIterator():
        block.append((row["i"], row["t"]))
        size += len(row["t"] or "") // 5
        if size >= BLOCK_WORDS:
            yield build_seeds(block)
            block, size = [], 0
    if block:
        yield build_seeds(block)


def benchmark_overlaps(
    docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """(id, item, first_word, n_words, n_equal), a row per document and item that overlap.

    An overlap has at least 13 words, or four fifths of a shorter item, of
    which at least four fifths are equal.  Null texts overlap nothing; an empty
    benchmark gives an empty result; repeated rows give repeated results.
    """
    ship_package(docs.sparkSession)
    item_type = benchmark.schema[item_col].dataType.simpleString()
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))
    schema = f"id {docs.schema[id_col].dataType.simpleString()}, item {item_type}, first_word int, n_words int, n_equal int"

    def search(seeds: Seeds) -> DataFrame:
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in groups(batches, "text"):
                found = find_overlaps([folded(t) for t in batch.column("text").to_pylist()], shared.value)
                text, item, *numbers = zip(*found) if found else [[]] * 5
                items = pa.array([shared.value.item_ids[i] for i in item], kind)
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").take(pa.array(text, pa.int64())), items, *(pa.array(n, pa.int32()) for n in numbers)],
                    ["id", "item", "first_word", "n_words", "n_equal"],
                )

        return rows.mapInArrow(run, schema)

    kind = pa.string() if item_type == "string" else pa.int32() if item_type == "int" else pa.int64()
    found = [search(seeds) for seeds in _blocks(benchmark, item_col, item_text_col)]
    out = reduce(DataFrame.unionByName, found) if found else docs.sparkSession.createDataFrame([], schema)
    return out.withColumnsRenamed({"id": id_col, "item": item_col})


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``docs`` without the rows that overlap a benchmark item; null texts stay."""
    ship_package(docs.sparkSession)

    def clean(seeds: Seeds) -> Callable:
        shared = docs.sparkSession.sparkContext.broadcast(seeds)

        def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for batch in groups(batches, text_col):
                found = {x[0] for x in find_overlaps([folded(t) for t in batch.column(text_col).to_pylist()], shared.value)}
                yield batch.filter(pa.array([i not in found for i in range(batch.num_rows)], pa.bool_()))

        return run

    for seeds in _blocks(benchmark, item_col, item_text_col):
        docs = docs.mapInArrow(clean(seeds), docs.schema)
    return docs
