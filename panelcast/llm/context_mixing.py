"""Language-model scores by logistic mixing of hashed-context bit predictors.

Frequent words have a Huffman code.  Each code bit is predicted in several
contexts: the place in the code alone, that place with the last very common
word (which tells the language), and with the word before.  Counts of zeros
and ones per hashed context come from the whole training corpus.  A mixer adds
the predictors' log-odds with weights picked by how well each context is
known; weights adapt online along the training texts, and a last map from mixed
log-odds to observed frequencies refines the probability.

Other words follow an escape code and are predicted from their own count and
their letters.  A text's probability is the product over its words and its end.
"""

from __future__ import annotations

import heapq
from collections import Counter
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass
from itertools import chain

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.storage import stored
from panelcast.llm.words import as_bytes, groups, mix
from panelcast.session import ship_package

KNOWN_WORDS = 1 << 17
CODED_WORDS = 1 << 16
COMMON_WORDS = 32
SLOT_BITS = 19
SLOTS = 1 << SLOT_BITS
GROUP_BYTES = 1 << 19
SLICE = 1 << 16
PRIOR = np.float32(0.4)
RATE = 0.2
STEPS = 24
GATES = 16
CONTEXTS = 3
LETTER_CONTEXTS = 4096
END = b""


class Index(dict):
    """Symbol of each known word; any other word is the escape."""

    def __missing__(self, word: bytes) -> int:
        return 0


@dataclass
class Code:
    """Known words with counts, and the Huffman code of the most frequent ones.

    Symbol 0 is the escape, symbol 1 the end of a text.
    """

    index: Index
    counts: np.ndarray
    first: np.ndarray
    sizes: np.ndarray
    nodes: np.ndarray
    bits: np.ndarray
    tokens: int
    types: int
    other_tokens: int
    other_once: float
    after_two: np.ndarray
    after_one: np.ndarray

    def spelling(self, words: list[bytes]) -> np.ndarray:
        """log10 probability of the letters of each word and its end."""
        two, one, starts = _letters(words)
        seen = self.after_two.reshape(-1, 256).sum(axis=1)
        chance = (self.after_two[two] + 4 * self.after_one[one]) / (seen[two // 256] + 4)
        return np.add.reduceat(np.log10(chance), starts)


def huffman(weights: list[int]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(first, sizes, nodes, bits): the inner nodes and bits on the path to each symbol."""
    heap = [(w, i) for i, w in enumerate(weights)]
    heapq.heapify(heap)
    parent: dict[int, tuple[int, int]] = {}
    new = len(weights)
    while len(heap) > 1:
        (a, x), (b, y) = heapq.heappop(heap), heapq.heappop(heap)
        parent[x], parent[y] = (new, 0), (new, 1)
        heapq.heappush(heap, (a + b, new))
        new += 1
    nodes, bits, sizes = [], [], []
    for symbol in range(len(weights)):
        at, begin = symbol, len(nodes)
        while at in parent:
            at, bit = parent[at]
            nodes.append(new - 1 - at)
            bits.append(bit)
        sizes.append(len(nodes) - begin)
    sizes = np.array(sizes, np.int64)
    return np.cumsum(sizes) - sizes, sizes, np.array(nodes, np.uint32), np.array(bits, np.int8)


def tokens_of(text: bytes) -> list[bytes]:
    """Lower-cased (A-Z) words, then the end."""
    return [*text.lower().split(), END]


def _vocabulary(train: DataFrame) -> DataFrame:
    """(word, n) over all training texts."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            seen: Counter[bytes] = Counter()
            for text in as_bytes(batch.column("text")):
                seen.update(tokens_of(text))
            yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.binary()), pa.array(seen.values(), pa.int64())], ["word", "n"])

    return train.select("text").mapInArrow(run, "word binary, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _summed(partials: DataFrame) -> Iterator[tuple[int, np.ndarray]]:
    """Sum rows (part, values) of float32 or int32 blobs per part; the parts are bounded by the model's size."""

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for part, values in zip(batch.column("part").to_pylist(), batch.column("values").to_pylist()):
                add = np.frombuffer(values, np.float64 if part < 0 else np.uint32)
                total[part] = total[part] + add if part in total else add.astype(np.float64 if part < 0 else np.uint64)
        yield _parts(total)

    for r in partials.repartition("part").mapInArrow(run, "part long, values binary").toLocalIterator():
        yield r["part"], np.frombuffer(r["values"], np.float64 if r["part"] < 0 else np.uint64)


def _parts(parts: dict[int, np.ndarray]) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays(
        [pa.array(parts.keys(), pa.int64()), pa.array([v.tobytes() for v in parts.values()], pa.binary())], ["part", "values"]
    )


def _letters(words: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Per letter of the words, the space after each included: its place in the table of
    letters after two others and after one other; and where each word starts."""
    data = np.frombuffer(b"".join(w + b" " for w in words), np.uint8).astype(np.int64)
    sizes = np.fromiter((len(w) + 1 for w in words), np.int64, len(words))
    starts = np.cumsum(sizes) - sizes
    one, two = np.concatenate(([32], data[:-1])), np.concatenate(([32, 32], data[:-2]))[: len(data)]
    two[starts[sizes > 1] + 1] = 32
    return ((two * 31 + one * 257) % LETTER_CONTEXTS) * 256 + data, one * 256 + data, starts


def learn_code(vocabulary: DataFrame, known_words: int, coded_words: int) -> Code:
    total = vocabulary.agg(F.sum("n"), F.count(F.lit(1))).first()
    # The least count that at most known_words words reach: no word is cut off among its equals.
    within = vocabulary.groupBy("n").count().orderBy(F.desc("n")).toLocalIterator()
    least, reached = 1 << 62, 0
    for row in within:
        reached += row["count"]
        if reached > known_words:
            break
        least = row["n"]
    top = vocabulary.where((F.length("word") > 0) & (F.col("n") >= least)).toPandas().sort_values(["n", "word"], ascending=[False, True])
    ends = vocabulary.where(F.length("word") == 0).first()
    words, counts = [None, END, *top["word"].map(bytes)], [0, ends["n"] if ends else 0, *top["n"].tolist()]
    # Words seen once stay uncoded: their share is the chance of a word not seen before.
    coded = min(coded_words, 2 + sum(c > 1 for c in counts[2:]))
    tokens = total[0] or 0
    others = tokens - sum(counts[:coded])
    floor = max(1, counts[coded - 1]) if coded < len(words) else 1

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        after = [np.zeros(256 * n, np.uint32) for n in (LETTER_CONTEXTS, 256)]
        for batch in batches:
            if batch.num_rows:
                for total, places in zip(after, _letters(batch.column("word").to_pylist())):
                    total += np.bincount(places, minlength=len(total)).astype(np.uint32)
        yield _parts(dict(enumerate(after)))

    rare = vocabulary.where(F.col("n") <= floor)
    after = dict(_summed(rare.select("word").mapInArrow(run, "part long, values binary")))
    two, one = (after.get(i, np.zeros(256 * n, np.uint64)).reshape(n, 256) for i, n in enumerate((LETTER_CONTEXTS, 256)))
    one = (one + 0.05) / (one.sum(axis=1, keepdims=True) + 0.05 * 256)
    once = vocabulary.where("n = 1").count()
    return Code(
        Index((w, i) for i, w in enumerate(words) if i), np.array(counts, np.int64), *huffman([others + 1, *(c + 1 for c in counts[1:coded])]),
        tokens, total[1] or 0, others, min(0.5, (once + 1) / (others + 2)), two.astype(np.float32).ravel(), one.astype(np.float32).ravel(),
    )


def _code_bits(code: Code, symbols: np.ndarray, begins: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(token of each bit, bit, slot per context) for the coded symbols of a group of texts."""
    coded = np.where(symbols < len(code.sizes), symbols, 0)
    sizes = code.sizes[coded]
    token = np.repeat(np.arange(len(coded), dtype=np.int32), sizes)
    path = np.repeat((code.first[coded] + sizes - np.cumsum(sizes)).astype(np.int32), sizes)
    path += np.arange(len(token), dtype=np.int32)
    place = np.arange(len(coded))
    begin = np.zeros(len(coded), np.int64)
    begin[begins] = begins
    begin = np.maximum.accumulate(begin)
    common = np.where((coded > 1) & (coded < 2 + COMMON_WORDS), place, -1)
    recent = np.concatenate(([-1], np.maximum.accumulate(common)[:-1]))
    recent = np.where(recent >= begin, coded[recent], 0)
    before = np.where(place > begin, np.concatenate(([0], symbols[:-1])), 1)
    node = code.nodes[path]
    slots = np.empty((CONTEXTS, len(path)), np.int32)
    slots[0] = node & np.uint32(SLOTS - 1)
    node *= np.uint32(0x9E3779B1)
    for k, context in ((1, recent), (2, before)):
        salted = np.repeat(mix((context + (k << 24)).astype(np.uint64)).astype(np.uint32), sizes)
        salted += node
        salted ^= salted >> np.uint32(15)
        salted *= np.uint32(0x85EBCA6B)
        slots[k] = salted >> np.uint32(32 - SLOT_BITS)
    return token, code.bits[path], slots


def _symbols(code: Code, texts: list[bytes]) -> tuple[list[list[bytes]], np.ndarray, np.ndarray]:
    tokens = [tokens_of(t) for t in texts]
    sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
    symbols = np.fromiter(map(code.index.__getitem__, chain.from_iterable(tokens)), np.int32, sizes.sum())
    return tokens, symbols, np.cumsum(sizes) - sizes


def _odds(counts: np.ndarray) -> np.ndarray:
    """Log-odds of a one from zeros and ones side by side."""
    return np.log((counts[..., 1] + PRIOR) / (counts[..., 0] + PRIOR))


def _level(counts: np.ndarray) -> np.ndarray:
    """How well a context is known: the weight set to mix with."""
    return np.minimum(np.log2(counts[..., 0] + counts[..., 1] + np.float32(1)), GATES - 1).astype(np.uint8)


def _mixed(weights: np.ndarray, gate: np.ndarray, odds: Sequence[np.ndarray]) -> np.ndarray:
    total = weights[:, 0][gate] * odds[0]
    for k in range(1, CONTEXTS):
        total += weights[:, k][gate] * odds[k]
    return total


def _zone(mixed: np.ndarray, gate: np.ndarray) -> np.ndarray:
    """Cell of the refining map: weight set and rounded mixed log-odds."""
    return gate * np.int32(STEPS) + np.clip(mixed + STEPS // 2, 0, STEPS - 1).astype(np.int32)


def learn_mixer(train: DataFrame, code: Code) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """(log-odds, levels, weights, refined) from one pass over the training texts.

    Each task reads its texts in order: it predicts a group of texts from what
    it has counted so far, moves the weights against the error, and then counts
    the group.  So weights are only ever judged on texts not yet counted.
    """
    shared = train.sparkSession.sparkContext.broadcast(code)

    def adapt(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((CONTEXTS, SLOTS, 2), np.uint32)
        weights = np.full((GATES, CONTEXTS), 1 / CONTEXTS)
        mass = np.zeros(GATES)
        zones = np.zeros((2, GATES * STEPS))
        for batch in groups(batches, "text", GROUP_BYTES):
            _, symbols, begins = _symbols(shared.value, as_bytes(batch.column("text")))
            _, bits, slots = _code_bits(shared.value, symbols, begins)
            seen = [counts[k].view(np.uint64)[slots[k], 0].view(np.uint32).reshape(-1, 2).astype(np.float32) for k in range(CONTEXTS)]
            odds, gate = [_odds(x) for x in seen], _level(seen[-1])
            mixed = _mixed(weights.astype(np.float32), gate, odds)
            error = bits - 1 / (1 + np.exp(-mixed))
            number = np.bincount(gate, minlength=GATES)
            for k in range(CONTEXTS):
                weights[:, k] += np.bincount(gate, error * odds[k], GATES) / np.maximum(1, number) * RATE
                np.add.at(counts[k].reshape(-1), slots[k] * 2 + bits, np.uint32(1))
            zone = _zone(mixed, gate)
            zones[0] += np.bincount(zone, bits, GATES * STEPS)
            zones[1] += np.bincount(zone, minlength=GATES * STEPS)
            mass += number
        yield _parts({-1: np.concatenate([(weights * mass[:, None]).ravel(), mass, zones.ravel()])})
        parts = counts.reshape(-1, SLICE)
        yield _parts({i: parts[i] for i in np.flatnonzero(parts.any(axis=1)).tolist()})

    total = np.zeros(GATES * (CONTEXTS + 1) + 2 * GATES * STEPS)
    counts = np.zeros((CONTEXTS * SLOTS * 2 // SLICE, SLICE), np.float32)
    for part, values in _summed(train.select("text").mapInArrow(adapt, "part long, values binary")):
        if part < 0:
            total = values
        else:
            counts[part] = values
    weights, mass, zones = np.split(total, [GATES * CONTEXTS, GATES * (CONTEXTS + 1)])
    weights = np.where(mass[:, None] > 0, weights.reshape(GATES, CONTEXTS) / np.maximum(mass, 1)[:, None], 1 / CONTEXTS)
    one, all_ = zones.reshape(2, -1)
    middle = np.tile(1 / (1 + np.exp(-(np.arange(STEPS) - STEPS / 2 + 0.5))), GATES)
    counts = counts.reshape(CONTEXTS, SLOTS, 2)
    return np.array([_odds(c) for c in counts]), _level(counts[-1]), weights.astype(np.float32), ((one + 50 * middle) / (all_ + 50)).astype(np.float32)


def score_texts(
    docs: DataFrame, train: Column, id_col: str = "doc_id", text_col: str = "text",
    known_words: int = KNOWN_WORDS, coded_words: int = CODED_WORDS,
) -> DataFrame:
    """(id, n_tokens, n_known, train_tokens, base_score, score, bits_per_byte) per row of ``docs``.

    Rows where ``train`` holds are learned from.  ``base_score`` is the log10
    probability under add-one word counts, ``score`` under the mixed model.
    Null texts count as empty: one end token.  Without training rows every
    count is 0.  Counts of all words are exact: the most frequent
    ``known_words`` are broadcast, all others are joined.
    """
    ship_package(docs.sparkSession)
    rows = docs.select(
        F.col(id_col).cast("long").alias("id"), F.xxhash64(text_col).alias("text_hash"), F.col(text_col).cast("binary").alias("text"),
        F.coalesce(train, F.lit(False)).alias("train"),
    )
    learn = rows.where("train")
    vocabulary = stored(_vocabulary(learn), "vocabulary")
    code = learn_code(vocabulary, known_words, coded_words)
    context = docs.sparkSession.sparkContext
    shared, model = context.broadcast(code), context.broadcast(learn_mixer(learn, code))
    unseen, size = code.other_once, max(1, code.other_tokens)

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        code, (odds_of, levels, weights, refined) = shared.value, model.value
        own = np.log10(code.counts + 1.0)
        for batch in groups(batches, "text", GROUP_BYTES):
            texts = as_bytes(batch.column("text"))
            tokens, symbols, begins = _symbols(code, texts)
            token, bits, slots = _code_bits(code, symbols, begins)
            odds, gate = [odds_of[k][slots[k]] for k in range(CONTEXTS)], levels[slots[-1]]
            mixed = _mixed(weights, gate, odds)
            chance = (1 / (1 + np.exp(-mixed)) + refined[_zone(mixed, gate)]) / 2
            score = np.bincount(token, np.log10(np.where(bits == 1, chance, 1 - chance)), len(symbols))
            spelled = np.flatnonzero((symbols == 0) | (symbols >= len(code.sizes)))
            flat = [w for t in tokens for w in t] if len(spelled) else []
            letters = np.zeros(len(symbols))
            if len(spelled):
                letters[spelled] = code.spelling([flat[i] for i in spelled])
                known = spelled[symbols[spelled] > 0]
                score[known] += np.log10((1 - unseen) * code.counts[symbols[known]] / size + unseen * 10.0 ** letters[known])
            sums = [np.add.reduceat(x, begins) for x in (np.where(symbols > 0, own[symbols], 0), score, (code.counts[symbols] > 0).astype(np.int64))]
            rare = np.flatnonzero(symbols == 0)
            doc = np.searchsorted(begins, rare, "right") - 1
            n, m = batch.num_rows, len(rare)
            # A text's own row has a word that no text can hold, so that it joins nothing and heaps up nowhere.
            alone = [b" %d" % h for h in batch.column("text_hash").to_pylist()]
            zeros = np.zeros(m)
            yield pa.RecordBatch.from_arrays(
                [
                    pa.concat_arrays([batch.column(c), batch.column(c).take(pa.array(doc))]) if c != "word" else pa.array(alone + [flat[i] for i in rare], pa.binary())
                    for c in ("id", "text_hash", "word")
                ] + [
                    pa.array(np.concatenate([a, b])) for a, b in (
                        (np.ones(n, np.int64), np.zeros(m, np.int64)), (np.diff(np.append(begins, len(symbols))), np.zeros(m, np.int64)),
                        (np.fromiter(map(len, texts), np.int64, n), np.zeros(m, np.int64)), (sums[2], np.zeros(m, np.int64)),
                        (sums[0], zeros), (sums[1], zeros), (np.zeros(n), letters[rare]),
                    )
                ],
                ["id", "text_hash", "word", "rows", "n_tokens", "bytes", "n_known", "base", "score", "letters"],
            )

    parts = rows.mapInArrow(run, "id long, text_hash long, word binary, rows long, n_tokens long, bytes long, n_known long, base double, score double, letters double")
    count = F.coalesce("n", F.lit(0))
    spelled = F.log10((1 - unseen) * count / size + unseen * F.pow(F.lit(10.0), F.greatest("letters", F.lit(-290.0))))
    rare = F.col("rows") == 0
    sums = parts.join(vocabulary, "word", "left").groupBy("id", "text_hash").agg(
        F.sum("rows").alias("rows"), F.sum("n_tokens").alias("n_tokens"), F.sum("bytes").alias("bytes"),
        F.sum(F.col("n_known") + (rare & (count > 0)).cast("long")).alias("n_known"),
        F.sum(F.col("base") + F.when(rare, F.log10(count + 1.0)).otherwise(0.0)).alias("base"),
        F.sum(F.col("score") + F.when(rare, spelled).otherwise(0.0)).alias("score"),
    )
    # Rows equal in id and text were summed together: share the sums out again.
    each = sums.select("*", F.explode(F.sequence(F.lit(1).cast("long"), "rows")))
    whole = lambda c: (F.col(c) / F.col("rows")).cast("long")
    base = F.col("base") / F.col("rows") - whole("n_tokens") * F.log10(F.lit(float(code.tokens + code.types + 1)))
    score = F.col("score") / F.col("rows")
    return each.select(
        F.col("id").alias(id_col), whole("n_tokens").alias("n_tokens"), whole("n_known").alias("n_known"),
        F.lit(code.tokens).cast("long").alias("train_tokens"), base.alias("base_score"), score.alias("score"),
        (-score / F.log10(F.lit(2.0)) / F.greatest(F.lit(1), whole("bytes"))).alias("bits_per_byte"),
    )
