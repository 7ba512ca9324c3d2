"""Periodic runs: stretches in which a text repeats the same few words over and over.

Squares (some words, followed at once by the same words) are caught while the
text is read.  Each completed, aligned block of 2^k words gets a catcher, which
waits for the block to come again 2^(k+1) - 1 to 2^(k+2) - 2 words later; every
stretch of that many words holds such a block, so no square escapes.  Each
appended word completes one window per k, and these are compared with what the
catchers wait for.  A catch is extended to both sides; while it reaches the last
word it stays open and grows with the words appended later.  Overlapping squares
of one period merge into one run.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, LongType, StructField, StructType

from panelcast.llm.words import Words, as_bytes, groups, mix
from panelcast.session import ship_package

MIN_EXPONENT = 4
MIN_LENGTH = 6
GROUP_BYTES = 1 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_RUN = StructType([StructField(c, LongType()) for c in ("start", "length", "period")])
_ARROW_RUN = pa.list_(pa.struct([(c, pa.int64()) for c in ("start", "length", "period")]))
_NONE = np.zeros((3, 0), np.int64)


class SquareCatchers:
    """Finds all maximal runs of a sequence of non-zero 64-bit words given piece by piece.

    ``capacity`` is the length of the whole sequence and ``longest`` the longest
    run to look for.  The result does not depend on how the words are cut into
    pieces.  Takes 8 bytes per word and level, of which there are log2(longest).
    """

    def __init__(self, capacity: int, longest: int | None = None):
        longest = capacity if longest is None else longest
        self.watched = [k for k in range(longest.bit_length()) if 2 * ((2 << k) - 1) <= longest]
        # windows[k][i] names the 2^k words from word i on; zero until the last of them is there.
        self.windows = [np.zeros(capacity + (4 << k), np.uint64) for k in range(max(1, longest.bit_length()))]
        self.size = 0
        self.open = _NONE
        self.closed = [_NONE]

    def append(self, words: np.ndarray) -> None:
        """Read on: advance open stretches, then compare the new windows with the catchers."""
        before, self.size = self.size, self.size + len(words)
        self._name_windows(before, words)
        begin, end, period = self.open
        stretches = [np.stack([begin, end + self._equal_after(end - period, end), period])]
        stretches += [self._caught(k, before) for k in self.watched]
        begin, end, period = stretches = np.concatenate(stretches, axis=1)
        growing = end == self.size
        self.open = stretches[:, growing]
        self.closed.append(stretches[:, ~growing & (end - begin >= 2 * period)])

    def runs(self) -> np.ndarray:
        """Rows (begin, end, period) of the runs so far, by begin, then period; each with its smallest period."""
        begin, end, period = self.open
        begin, end, period = found = np.concatenate([*self.closed, self.open[:, end - begin >= 2 * period]], axis=1)
        begin, end, period = found = found[:, np.lexsort((period, end, begin))]
        # A stretch of period q also has the periods 2q, 3q and so on.
        first = np.ones(len(begin), bool)
        first[1:] = (begin[1:] != begin[:-1]) | (end[1:] != end[:-1])
        found = found[:, first]
        return found[:, np.lexsort((found[2], found[0]))].T

    def _name_windows(self, before: int, words: np.ndarray) -> None:
        self.windows[0][before : self.size] = words
        for k in range(1, len(self.windows)):
            half = 1 << (k - 1)
            low, high = max(0, before - 2 * half + 1), self.size - 2 * half + 1
            if high <= low:
                break
            parts = self.windows[k - 1]
            self.windows[k][low:high] = mix(parts[low:high] * _STEP + parts[low + half : high + half])

    def _caught(self, k: int, before: int) -> np.ndarray:
        """Stretches around blocks of 2^k words that the words since ``before`` completed anew."""
        size, names = 1 << k, self.windows[k]
        low, high = max(0, before - 5 * size + 3) // size * size, self.size - 3 * size + 2
        if high <= low:
            return _NONE
        waited = sliding_window_view(names, 2 * size)[low + 2 * size - 1 : high + 2 * size - 1 : size]
        row, place = np.nonzero(waited == names[low:high:size, None])
        block, period = low + row * size, 2 * size - 1 + place
        # When the block before came again at the same distance, its catcher has the stretch already.
        earlier = np.maximum(block - size, 0)
        new = (block + period + size > before) & ((block == 0) | (names[earlier] != names[earlier + period]))
        block, period = block[new], period[new]
        end = block + period + size
        return np.stack([block - self._equal_before(k, block, period), end + self._equal_after(end - period, end), period])

    def _equal_before(self, k: int, at: np.ndarray, period: np.ndarray) -> np.ndarray:
        """How many words, fewer than 2^k, before ``at`` equal those ``period`` words later."""
        start = at.copy()
        for j in reversed(range(k)):
            to = start - (1 << j)
            names = self.windows[j]
            start = np.where((to >= 0) & (names[to] == names[to + period]), to, start)
        return at - start

    def _equal_after(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """How many words from ``left`` on equal those from ``right`` on."""
        begin = right
        for j in reversed(range(len(self.windows))):
            names, size = self.windows[j], 1 << j
            there = right + size <= self.size
            step = size * (there & (names[left] == names[np.where(there, right, 0)]))
            left, right = left + step, right + step
        return right - begin


def text_runs(texts: list[bytes], min_exponent: float = MIN_EXPONENT, min_length: int = MIN_LENGTH) -> tuple[Words, list[np.ndarray]]:
    """The words of the texts, and each text's runs as rows (start, length, period).

    The texts are read as one sequence, with a word between them that stands nowhere else.
    """
    words = Words(texts)
    total = len(words.hashes) + len(texts)
    text = np.arange(len(texts))
    ends = words.first + words.counts + text
    sequence = np.empty(total, np.uint64)
    sequence[ends] = mix((text + 1).astype(np.uint64) * _STEP)
    sequence[np.delete(np.arange(total), ends)] = words.hashes
    catchers = SquareCatchers(total, int(words.counts.max(initial=1)))
    catchers.append(sequence)
    begin, end, period = catchers.runs().T
    enough = end - begin >= np.maximum(min_length, min_exponent * period)
    begin, end, period = begin[enough], end[enough], period[enough]
    owner = np.searchsorted(ends, begin)
    found = np.column_stack([begin - (words.first + text)[owner], end - begin, period])
    return words, np.split(found, np.searchsorted(owner, text))[1:]


def collapse(words: list[bytes], runs: np.ndarray) -> bytes:
    """The words joined by spaces, of each run only the first period."""
    keep = np.ones(len(words), bool)
    for start, length, period in runs.tolist():
        keep[start + period : start + length] = False
    return b" ".join([words[i] for i in np.flatnonzero(keep).tolist()])


def find_word_runs(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_exponent: float = MIN_EXPONENT, min_length: int = MIN_LENGTH,
) -> DataFrame:
    """(id, n_words, runs, collapsed) per row of ``docs``, in which ids may be of any type.

    A run is a stretch of words with smallest period q that is at least
    ``min_exponent`` times q and ``min_length`` words long and cannot be
    extended.  ``runs`` lists start word, length and period by start, then
    period; ``collapsed`` is the text with every run cut to its first period,
    white space as one space.  Null and blank texts have no words and no runs.
    Repeated rows each get their own result; an empty table gives an empty one.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(F.col(id_col).alias("id"), F.col(text_col).cast("binary").alias("text"))

    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in groups(batches, "text", GROUP_BYTES):
            texts = as_bytes(batch.column("text"))
            words, found = text_runs(texts, min_exponent, min_length)
            collapsed = [collapse(text.split(), runs) for text, runs in zip(texts, found)]
            listed = [[{"start": a, "length": n, "period": p} for a, n, p in runs.tolist()] for runs in found]
            yield pa.RecordBatch.from_arrays(
                [batch.column("id"), pa.array(words.counts), pa.array(listed, _ARROW_RUN), pa.array(collapsed, pa.binary())],
                ["id", "n_words", "runs", "collapsed"],
            )

    schema = StructType([
        rows.schema["id"], StructField("n_words", LongType()), StructField("runs", ArrayType(_RUN)), StructField("collapsed", BinaryType()),
    ])
    return rows.mapInArrow(search, schema).select(F.col("id").alias(id_col), "n_words", "runs", F.col("collapsed").cast("string").alias("collapsed"))
