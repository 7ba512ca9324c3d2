"""Toxicity scores from a learned lexicon, matched with tolerance for misspelling.

The lexicon holds terms that occur mostly in texts labelled toxic, and stems
that many such terms share.  Its trie is
intersected with Levenshtein automata: a state is the set of trie nodes that a
token's letters can reach with at most one edit.  States and their transitions
are built when first needed and then shared by all tokens.  The words around a
match decide its weight: quotation and reporting count less, address counts
more.  A logistic regression turns the weights into a probability.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from panelcast.llm.decontaminate import folded
from panelcast.llm.storage import stored
from panelcast.session import ship_package

TRAIN_ROWS = 50_000
LEXICON_TERMS = 2_000
MIN_SUPPORT = 3
MIN_SHARE = 0.002
MIN_ODDS = 12.0
STEM_BYTES = range(5, 11)
STEM = b"*"
FUZZY_LETTERS = 5
FUZZY_WEIGHT = 0.7
CONTEXT_WORDS = 5
QUOTED_WEIGHT = 0.25
ADDRESS_WEIGHT = 1.3
QUOTES = '"“”„«»'
REPORTING = frozenset(b"said says wrote writes called calls quote quoted word term phrase insult slur dit sagte dijo".split())
ADDRESS = frozenset(b"you your youre ur u du dein tu ton vous eres".split())


class FuzzyLexicon:
    """A trie of terms that finds tokens within one edit; short terms must match exactly.

    A term that ends in ``*`` is a stem and matches what begins with it.
    ``ordinary`` tokens never match by an edit.
    """

    def __init__(self, terms: dict[bytes, float], ordinary: Iterable[bytes] = ()):
        self.ordinary = {w: terms.get(w, 0.0) for w in ordinary}
        self.stem_weights: dict[int, float] = {}
        self.children: list[dict[int, int]] = [{}]
        self.weights: list[tuple[float, int] | None] = [None]
        for term, weight in terms.items():
            at = 0
            for c in term.removesuffix(STEM):
                if c not in self.children[at]:
                    self.children[at][c] = len(self.children)
                    self.children.append({})
                    self.weights.append(None)
                at = self.children[at][c]
            if term.endswith(STEM):
                self.stem_weights[at] = weight
            else:
                self.weights[at] = (weight, 1 if len(term) >= FUZZY_LETTERS else 0)
        start = self._closed({(0, 0)})
        self.states = {start: 0}
        self.members = [start]
        self.steps: list[dict[int, int]] = [{}]
        self.stems = [0.0]

    def _closed(self, state: set[tuple[int, int]]) -> frozenset[tuple[int, int]]:
        """With the nodes reached by leaving out a letter of the term."""
        return frozenset(state | {(child, 1) for node, edits in state if not edits for child in self.children[node].values()})

    def _step(self, at: int, letter: int) -> int:
        reached = set()
        for node, edits in self.members[at]:
            children = self.children[node]
            if letter in children:
                reached.add((children[letter], edits))
            if not edits:
                reached.add((node, 1))
                reached.update((child, 1) for child in children.values())
        state = self._closed(reached)
        if state not in self.states:
            self.states[state] = len(self.members)
            self.members.append(state)
            self.steps.append({})
            self.stems.append(max((self.stem_weights.get(n, 0.0) for n, e in state if not e), default=0.0))
        self.steps[at][letter] = self.states[state]
        return self.states[state]

    def weight(self, token: bytes) -> float:
        """Weight of the best matching term, lowered for an edit; 0 without a match."""
        at, best = 0, 0.0
        for letter in token:
            after = self.steps[at].get(letter)
            at = self._step(at, letter) if after is None else after
            if self.stems[at] > best:
                best = self.stems[at]
            if not self.members[at]:
                return best
        if token in self.ordinary:
            return max(best, self.ordinary[token])
        return max([best, *(w[0] * (FUZZY_WEIGHT if e else 1.0) for n, e in self.members[at] if (w := self.weights[n]) and e <= w[1])])


def evidence(text: str, lexicon: FuzzyLexicon, memo: dict[bytes, float]) -> tuple[float, int]:
    """(weighted matches, words) of a text."""
    words = folded(text.lower()).split()
    total = 0.0
    if len(memo) > 1_000_000:
        memo.clear()
    matched = set()
    for word in set(words):
        weight = memo.get(word)
        if weight is None:
            weight = memo[word] = lexicon.weight(word)
        if weight:
            matched.add(word)
    if matched:
        quoted = _quoted_words(text)
        for i, word in enumerate(words):
            if word in matched:
                near = words[max(0, i - CONTEXT_WORDS) : i + CONTEXT_WORDS + 1]
                weight = memo[word]
                if (word in quoted) or not REPORTING.isdisjoint(near):
                    weight *= QUOTED_WEIGHT
                elif not ADDRESS.isdisjoint(near):
                    weight *= ADDRESS_WEIGHT
                total += weight
    return total, len(words)


def _quoted_words(text: str) -> set[bytes]:
    """Words that stand between quotation marks wherever they occur."""
    if not any(q in text for q in QUOTES):
        return set()
    for q in QUOTES[1:]:
        text = text.replace(q, '"')
    parts = text.split('"')
    inside = [p for i, p in enumerate(parts) if i % 2 and i < len(parts) - 1 and len(p) < 300]
    outside = {w for i, p in enumerate(parts) if not (i % 2 and i < len(parts) - 1 and len(p) < 300) for w in folded(p).split()}
    return {w for p in inside for w in folded(p).split()} - outside


def _features(found: np.ndarray) -> np.ndarray:
    total, words = found[:, 0], found[:, 1]
    return np.column_stack([np.ones(len(found)), np.minimum(total, 1.0), np.log1p(total), np.log1p(200 * total / np.maximum(words, 20))])


def fit_logistic(x: np.ndarray, y: np.ndarray, penalty: float = 1.0) -> np.ndarray:
    """Newton's method for an L2-penalised logistic regression; the first column is the intercept."""
    weights = np.zeros(x.shape[1])
    ridge = np.diag([1e-6, *[penalty] * (x.shape[1] - 1)])
    for _ in range(50):
        p = 1 / (1 + np.exp(-x @ weights))
        step = np.linalg.solve((x * (p * (1 - p))[:, None]).T @ x + ridge, x.T @ (y - p) - ridge @ weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def learn_lexicon(sample: DataFrame, terms: int = LEXICON_TERMS) -> tuple[dict[bytes, float], list[bytes]]:
    """Terms of ``sample`` (text, toxic) that occur mostly in toxic texts, with weights up to 1.

    A term counts per toxic text, but at most three times per word before it, so
    copies of one text lend little support; for a stem the words that begin with
    it take that place.  Also
    returns the ordinary words of clean texts that lie one edit from a term.
    """

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            clean: Counter[bytes] = Counter()
            pairs: Counter[tuple[bytes, bytes]] = Counter()
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist()):
                words = folded(text.lower()).split()
                stems = {(w[:n] + STEM, w) for w in set(words) for n in STEM_BYTES if n < len(w)}
                if toxic:
                    pairs.update(dict(zip(words, [b"", *words])).items())
                    pairs.update(dict(stems).items())
                else:
                    clean.update(set(words) | {s for s, _ in stems})
            term, context = zip(*pairs) if pairs else ((), ())
            yield pa.RecordBatch.from_arrays(
                [pa.array([*term, *clean], pa.binary()), pa.array([*context, *[None] * len(clean)], pa.binary()), pa.array([*pairs.values(), *clean.values()], pa.int64())],
                ["term", "context", "n"],
            )

    texts = sample.groupBy("toxic").count().collect()
    number = {bool(r["toxic"]): r["count"] for r in texts}
    toxic, clean = number.get(True, 0), number.get(False, 0)
    if not toxic:
        return {}, []
    counts = sample.mapInArrow(run, "term binary, context binary, n long").groupBy("term", "context").agg(F.sum("n").alias("n"))
    in_toxic = F.col("context").isNotNull()
    counts = counts.groupBy("term").agg(
        F.least(F.sum(F.when(in_toxic, F.col("n")).otherwise(0)), 3 * F.count("context")).alias("toxic"),
        F.sum(F.when(in_toxic, 0).otherwise(F.col("n"))).alias("clean"),
    )
    counts = stored(counts, "terms")
    # Two standard deviations less, so that a few chance occurrences don't make a term.
    least = F.col("toxic") - 2 * F.sqrt("toxic")
    odds = (least / toxic) / ((F.col("clean") + 1) / (clean + 1))
    support = max(MIN_SUPPORT, math.ceil(toxic * MIN_SHARE))
    rows = counts.where((F.col("toxic") >= support) & (odds >= MIN_ODDS) & (F.length("term") >= 3)).orderBy(F.desc("toxic"), "term").limit(terms).collect()
    found = {bytes(r["term"]): r["toxic"] / (r["toxic"] + r["clean"] + 1.0) for r in rows}

    def near(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon = FuzzyLexicon({t: w for t, w in found.items() if not t.endswith(STEM)})
        for batch in batches:
            yield batch.filter(pa.array([lexicon.weight(t) > 0 and t not in found for t in batch.column("term").to_pylist()], pa.bool_()))

    clean_words = counts.where((F.col("clean") >= MIN_SUPPORT) & (F.col("clean") > F.col("toxic"))).select("term")
    return found, [bytes(r["term"]) for r in clean_words.mapInArrow(near, "term binary").collect()]


def score_toxicity(
    docs: DataFrame, labels: DataFrame, may_learn: Column, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic", train_rows: int = TRAIN_ROWS,
) -> DataFrame:
    """``docs``' ids with ``score``, the probability that the text is toxic, and ``evidence``.

    ``labels`` has the id and a 0/1 label; ``may_learn`` picks the label rows to
    learn from, of which a fixed pseudo-random choice of at most ``train_rows``
    is used.  Only the text enters a score.  Null and empty texts score as texts
    without a match.  Without usable labels every score is 0.5.
    """
    ship_package(docs.sparkSession)
    # At most train_rows rows, so the broadcast has a fixed bound.
    chosen = (
        labels.where(may_learn & F.col(label_col).isNotNull() & F.col(id_col).isNotNull())
        .select(F.col(id_col).alias("_id"), (F.col(label_col) > 0).alias("toxic")).orderBy(F.xxhash64("_id"), "_id").limit(train_rows)
    )
    chosen = docs.sparkSession.createDataFrame(chosen.toPandas(), chosen.schema).dropDuplicates(["_id"])
    sample = docs.select(F.col(id_col).alias("_id"), F.coalesce(F.col(text_col), F.lit("")).alias("text")).join(F.broadcast(chosen), "_id").select("text", "toxic")
    context = docs.sparkSession.sparkContext
    terms = context.broadcast(learn_lexicon(sample))

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lexicon, memo = FuzzyLexicon(*terms.value), {}
        for batch in batches:
            found = np.array([evidence(t or "", lexicon, memo) for t in batch.column("text").to_pylist()], float).reshape(-1, 2)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found[:, 0]), pa.array(found[:, 1])], [batch.schema.names[0], "evidence", "words"])

    measured = sample.select("toxic", "text").mapInArrow(measure, "toxic boolean, evidence double, words double").toPandas()
    y = measured["toxic"].to_numpy(float)
    weights = fit_logistic(_features(measured[["evidence", "words"]].to_numpy(float)), y) if len(y) else np.zeros(4)
    kind = docs.schema[id_col].dataType.simpleString()
    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text")).mapInArrow(measure, f"id {kind}, evidence double, words double")

    @F.pandas_udf("double")
    def probability(evidence: pd.Series, words: pd.Series) -> pd.Series:
        return pd.Series(1 / (1 + np.exp(-_features(np.column_stack([evidence, words])) @ weights)))

    return scored.select(F.col("id").alias(id_col), probability("evidence", "words").alias("score"), "evidence")
