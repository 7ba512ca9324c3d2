"""Token ids of documents in compact binary files that can be read block by block.

Ids are stored in blocks of 1,024 with a patched frame of reference: the block's
minimum is subtracted, and the rest is packed at a width that holds most values.
The high bits of the outliers stand in an exception list.  A file ends with an
index of its blocks and documents:

    block ...   count u16, exceptions u16, minimum u32, width u8, width of places u8,
                width of high bits u8, packed values, packed places, packed high bits
    index       byte offset of each block as u64, then the blocks of the document
                sizes, then the document ids as a JSON list
    trailer     file number, ids, documents, blocks, byte offsets of the index, of the
                sizes and of the JSON list, as seven u64, then ``PFORIDS1``

All numbers are little-endian.  Every part is followed by a line feed, because
Spark's text sink writes them: so files go to any store that Spark can reach, and
a lost task leaves nothing behind.
"""

from __future__ import annotations

import json
import os
import struct
from collections.abc import Callable, Iterable, Iterator
from functools import lru_cache
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from panelcast.llm.words import groups
from panelcast.session import ship_package

BLOCK_IDS = 1024
#: Share of a block's values that the packed width must hold.
PACKED_SHARE = 0.9
#: Text per file; readers hold a file in memory.
FILE_BYTES = 32 << 20
END_ID = 1
#: Bytes of the words that a Python worker remembers.
CACHE_BYTES = 12 << 20

_BLOCK = "<HHIBBB"
_TRAILER = "<7Q8s"
_BLOCK_SIZE, _TRAILER_SIZE = struct.calcsize(_BLOCK), struct.calcsize(_TRAILER)
_MAGIC = b"PFORIDS1"


def pack(values: np.ndarray, width: int) -> bytes:
    """The low ``width`` bits of each value, one after the other."""
    return np.packbits((values[:, None] >> np.arange(width, dtype=np.uint32)) & 1, bitorder="little").tobytes()


def unpack(data: bytes, count: int, width: int) -> np.ndarray:
    bits = np.unpackbits(np.frombuffer(data, np.uint8), count=count * width, bitorder="little").reshape(count, width)
    return bits @ (np.uint32(1) << np.arange(width, dtype=np.uint32))


def encode_block(ids: np.ndarray) -> bytes:
    """One block of up to 65,535 unsigned 32-bit values."""
    low = int(ids.min())
    rest = (ids - low).astype(np.uint32)
    width = int(np.partition(rest, int(PACKED_SHARE * (len(rest) - 1)))[int(PACKED_SHARE * (len(rest) - 1))]).bit_length()
    places = np.flatnonzero(rest >> np.uint32(width)) if width < 32 else np.zeros(0, np.int64)
    high = rest[places] >> np.uint32(width)
    place_width, high_width = (int(x.max(initial=0)).bit_length() for x in (places, high))
    head = struct.pack(_BLOCK, len(ids), len(places), low, width, place_width, high_width)
    return b"".join([head, pack(rest, width), pack(places.astype(np.uint32), place_width), pack(high, high_width)])


def decode_block(data: bytes, at: int) -> tuple[np.ndarray, int]:
    """The values of the block at byte ``at``, and the byte after it."""
    count, exceptions, low, width, place_width, high_width = struct.unpack_from(_BLOCK, data, at)
    at += _BLOCK_SIZE
    parts = []
    for n, bits in ((count, width), (exceptions, place_width), (exceptions, high_width)):
        size = -(-n * bits // 8)
        parts.append(unpack(data[at : at + size], n, bits))
        at += size
    values, places, high = parts
    values[places] |= high << np.uint32(width)
    return values + np.uint32(low), at


class TokenFile:
    """Reads one file; any document is decoded from the blocks that hold it."""

    def __init__(self, data: bytes):
        self.data = data
        self.number, self.n_ids, documents, blocks, index, sizes, names, magic = struct.unpack_from(_TRAILER, data, len(data) - _TRAILER_SIZE - 1)
        if magic != _MAGIC:
            raise ValueError("not a complete token file")
        self.blocks = np.frombuffer(data, "<u8", blocks, index)
        self.names = json.loads(data[names : len(data) - _TRAILER_SIZE - 2])
        self.sizes = np.zeros(documents, np.int64)
        for i in range(0, documents, BLOCK_IDS):
            values, sizes = decode_block(data, sizes)
            self.sizes[i : i + BLOCK_IDS] = values
        self.starts = np.cumsum(self.sizes) - self.sizes

    def ids(self, begin: int, end: int) -> np.ndarray:
        """Ids number ``begin`` to ``end`` of the file."""
        first, last = begin // BLOCK_IDS, -(-end // BLOCK_IDS)
        found = [decode_block(self.data, int(at))[0] for at in self.blocks[first:last]]
        return np.concatenate(found or [np.zeros(0, np.uint32)])[begin - first * BLOCK_IDS : end - first * BLOCK_IDS]


class WordEncoder:
    """Token ids of texts for a tokenizer that drops white space and never looks across it.

    Every distinct word is encoded once and remembered.  Once the words hold half of ``limit`` bytes,
    those that do not come again before the next such half are forgotten.
    """

    def __init__(self, tokenizer, limit: int = CACHE_BYTES):
        self.tokenizer, self.limit = tokenizer, limit
        self.known: dict[bytes, bytes] = {}
        self.older: dict[bytes, bytes] = {}
        self.size = 0

    def __call__(self, texts: list[str]) -> Iterator[np.ndarray]:
        split = [text.encode().split() for text in texts]
        if self.size > self.limit // 2:
            self.known, self.older, self.size = {}, self.known, 0
        missing = set(chain.from_iterable(split)) - self.known.keys()
        self.size += sum(map(len, missing))
        again = missing & self.older.keys()
        self.known.update((w, self.older[w]) for w in again)
        new = list(missing - again)
        found = self.tokenizer.encode_batch_fast([w.decode() for w in new], add_special_tokens=False)
        self.known.update((w, np.array(e.ids, "<u4").tobytes()) for w, e in zip(new, found))
        for words in split:
            yield np.frombuffer(b"".join(map(self.known.__getitem__, words)), "<u4")


@lru_cache(maxsize=1)
def _encoder(model: str, by_words: bool) -> Callable[[list[str]], Iterable]:
    """The encoder of a Python worker, which its tasks share one after the other."""
    # One task has one core.
    os.environ["TOKENIZERS_PARALLELISM"] = "false"
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(model)
    return WordEncoder(tokenizer) if by_words else lambda texts: [e.ids for e in tokenizer.encode_batch_fast(texts, add_special_tokens=False)]


def write_token_files(
    docs: DataFrame, path: str, tokenizer_file: str, id_col: str = "doc_id", text_col: str = "text", end_id: int = END_ID,
    by_words: bool = False,
) -> None:
    """Encode every text, append ``end_id`` to each, and write the ids in ascending order of document id.

    ``tokenizer_file`` is a JSON file of the tokenizers library, read on the
    driver and sent to the tasks.  For a tokenizer that drops white space and
    never looks across it, ``by_words`` gives the same ids much faster.  Null and empty texts give the end id alone.
    Null document ids come first; rows with equal ids are ordered by a hash of
    their text.  The number of files grows with the size of the texts.  An
    empty table gives a file without documents, or none.
    """
    spark = docs.sparkSession
    ship_package(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        model = spark.sparkContext.broadcast(f.read())
    rows = docs.select(F.col(id_col).alias("id"), F.xxhash64(text_col).alias("hash"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"))
    size = rows.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    files = max(int(spark.conf.get("spark.sql.shuffle.partitions")), -(-size // FILE_BYTES))

    def encode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoded = _encoder(model.value, by_words)
        names, sizes, starts = [], [], []
        left, at, total = np.zeros(0, np.uint32), 0, 0

        def parts(values: list[bytes]) -> pa.RecordBatch:
            nonlocal at
            at += sum(len(v) + 1 for v in values)
            return pa.RecordBatch.from_arrays([pa.array(values, pa.binary())], ["value"])

        def blocks(values: np.ndarray, index: list[int]) -> list[bytes]:
            out, place = [], at
            for i in range(0, len(values), BLOCK_IDS):
                out.append(encode_block(values[i : i + BLOCK_IDS]))
                index.append(place)
                place += len(out[-1]) + 1
            return out

        for batch in groups(batches, "text"):
            ids = [np.append(np.asarray(x, np.uint32), np.uint32(end_id)) for x in encoded(batch.column("text").to_pylist())]
            names += [None if x is None else str(x) for x in batch.column("id").to_pylist()]
            sizes += map(len, ids)
            ids = np.concatenate([left, *ids])
            whole = len(ids) // BLOCK_IDS * BLOCK_IDS
            total, left = total + whole, ids[whole:]
            yield parts(blocks(ids[:whole], starts))
        total += len(left)
        yield parts(blocks(left, starts))
        index = at
        yield parts([np.array(starts, "<u8").tobytes()])
        size_index = at
        yield parts([b"".join(encode_block(np.array(sizes[i : i + BLOCK_IDS], np.uint32)) for i in range(0, len(sizes), BLOCK_IDS))])
        trailer = struct.pack(_TRAILER, TaskContext.get().partitionId(), total, len(sizes), len(starts), index, size_index, at, _MAGIC)
        yield parts([json.dumps(names).encode(), trailer])

    ordered = rows.repartitionByRange(files, "id", "hash").sortWithinPartitions("id", "hash")
    ordered.drop("hash").mapInArrow(encode, "value binary").select(F.col("value").cast("string").alias("value")).write.text(path)


def read_token_files(spark: SparkSession, path: str, id_col: str = "doc_id", id_type: str = "long") -> DataFrame:
    """(id, start, n_tokens, ids) per document: ``start`` counts the ids of all documents before it.

    ``ids`` holds the document's ids as little-endian unsigned 32-bit integers.
    """
    ship_package(spark)
    files = spark.read.format("binaryFile").load(path).select("content")

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ends = [struct.unpack_from(_TRAILER, x.as_buffer(), len(x.as_buffer()) - _TRAILER_SIZE - 1) for x in batch.column(0)]
            yield pa.RecordBatch.from_arrays([pa.array([e[i] for e in ends], pa.int64()) for i in (0, 1)], ["file", "n_ids"])

    def decode(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for content in batch.column(0):
                file = TokenFile(content.as_py())
                begin = 0
                while begin < len(file.sizes):
                    # About a million ids at a time, or one document.
                    end = max(begin + 1, int(np.searchsorted(file.starts, file.starts[begin] + (1 << 20))))
                    first = int(file.starts[begin])
                    data = file.ids(first, int(file.starts[end - 1] + file.sizes[end - 1])).astype("<u4").tobytes()
                    cuts = [(4 * (s - first), 4 * (s - first + n)) for s, n in zip(file.starts[begin:end].tolist(), file.sizes[begin:end].tolist())]
                    yield pa.RecordBatch.from_arrays(
                        [
                            pa.array([file.number] * (end - begin), pa.int64()), pa.array(file.names[begin:end], pa.string()),
                            pa.array(file.starts[begin:end]), pa.array(file.sizes[begin:end]), pa.array([data[a:b] for a, b in cuts], pa.binary()),
                        ],
                        ["file", "name", "place", "n_tokens", "ids"],
                    )
                    begin = end

    # One row per file.
    earlier = Window.orderBy("file").rowsBetween(Window.unboundedPreceding, -1)
    offsets = files.mapInArrow(count, "file long, n_ids long").select("file", F.coalesce(F.sum("n_ids").over(earlier), F.lit(0)).alias("offset"))
    found = files.mapInArrow(decode, "file long, name string, place long, n_tokens long, ids binary")
    return found.join(F.broadcast(offsets), "file").select(
        F.col("name").cast(id_type).alias(id_col), (F.col("offset") + F.col("place")).alias("start"), "n_tokens", "ids"
    )
