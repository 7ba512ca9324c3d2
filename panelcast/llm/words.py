"""Word splitting and vectorised hashing of word windows for groups of texts.

Texts are UTF-8 bytes.  A word is a run of bytes other than space and
``\\t\\n\\v\\f\\r``, which is how ``bytes.split`` splits.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa

SPACE = 32
GROUP_BYTES = 1 << 21

_WORD_BASE = np.uint64(0x9E3779B97F4A7C15)
_WINDOW_BASE = 0xD6E8FEB86659FD93
_MASK64 = (1 << 64) - 1


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every input bit over all 64 output bits (a bijection)."""
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xFF51AFD7ED558CCD)
    x = x ^ (x >> np.uint64(33))
    x = x * np.uint64(0xC4CEB9FE1A85EC53)
    return x ^ (x >> np.uint64(33))


_BYTE_VALUES = mix(np.arange(1, 257, dtype=np.uint64))
_BYTE_VALUES[SPACE] = 0


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base & _MASK64, np.uint64)
    out[:1] = 1
    return np.cumprod(out, dtype=np.uint64)


class Words:
    """The words of a group of texts in one buffer, with one 64-bit hash each.

    ``counts`` holds the words of each text, ``first`` the index of its first
    word, ``starts`` and ``ends`` the byte range of each word in ``buffer``,
    where words are joined by one space.
    """

    def __init__(self, texts: list[bytes]):
        split = [t.split() for t in texts]
        self.counts = np.fromiter(map(len, split), np.int64, len(split))
        self.first = np.concatenate(([0], np.cumsum(self.counts)[:-1])) if len(split) else self.counts
        self.buffer = b"".join(b" ".join(w) + b" " for w in split if w)
        data = np.frombuffer(self.buffer, np.uint8)
        self.ends = np.flatnonzero(data == SPACE)
        self.starts = np.concatenate(([0], self.ends[:-1] + 1)) if len(self.ends) else self.ends
        self.hashes = self._hash_words(data)

    def _hash_words(self, data: np.ndarray) -> np.ndarray:
        if not len(self.starts):
            return np.zeros(0, np.uint64)
        sizes = self.ends - self.starts + 1
        place = np.arange(len(data), dtype=np.int64) - np.repeat(self.starts, sizes)
        values = _BYTE_VALUES[data] * _powers(int(_WORD_BASE), int(sizes.max()))[place]
        return mix(np.add.reduceat(values, self.starts))

    def text_of_word(self) -> np.ndarray:
        """Index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def windows(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Start word and rolling hash of every window of ``n`` words inside one text."""
        total = len(self.hashes)
        if total < n:
            return np.zeros(0, np.int64), np.zeros(0, np.uint64)
        last = np.repeat(self.first + self.counts - n, self.counts)
        begins = np.flatnonzero(np.arange(total) <= last)
        return begins, rolling(self.hashes, n)[begins]


def rolling(values: np.ndarray, n: int) -> np.ndarray:
    """Rabin-Karp hash, modulo 2**64, of every run of ``n`` values.

    A prefix polynomial gives each run by one subtraction; multiplying by the
    inverse power of the base removes the dependence on the position.
    """
    size = len(values)
    prefix = np.zeros(size + 1, np.uint64)
    np.cumsum(values * _powers(_WINDOW_BASE, size), out=prefix[1:])
    inverse = _powers(pow(_WINDOW_BASE, -1, 1 << 64), size - n + 1)
    return mix((prefix[n:] - prefix[: size - n + 1]) * inverse)


def as_bytes(column: pa.Array) -> list[bytes]:
    """A binary Arrow column as bytes, null as empty."""
    return [x or b"" for x in column.to_pylist()]


def groups(batches: Iterable[pa.RecordBatch], text: str, limit: int = GROUP_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut batches so that each piece holds at most ``limit`` text bytes, or one text."""
    for batch in batches:
        sizes = np.fromiter((len(x) if x else 0 for x in batch.column(text).to_pylist()), np.int64, batch.num_rows)
        begin = total = 0
        for i, size in enumerate(sizes):
            if i > begin and total + size > limit:
                yield batch.slice(begin, i - begin)
                begin, total = i, 0
            total += size
        if batch.num_rows > begin:
            yield batch.slice(begin)
