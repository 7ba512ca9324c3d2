"""Personal data in texts: pattern spans, and more spans by weak supervision.

Emails, IP addresses, payment cards and international phone numbers are found
by pattern.  Further candidates, local phone numbers and secrets such as keys
and passwords, are judged by several weak labelers: patterns, a gazetteer of
words that announce such data, and the context.  Expectation-maximisation
estimates how reliable each labeler is from their votes over the whole corpus,
and the resulting probabilities train a span classifier on the span's shape.
"""

from __future__ import annotations

import re
from bisect import bisect_right
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.session import ship_package

KINDS = ("email", "ip", "card", "phone")
MORE_KINDS = ("local_phone", "secret")
MIN_CHANCE = 0.5

_LOCAL = frozenset("ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789._%+-")
_DOMAIN = re.compile(r"@[A-Za-z0-9-]+(?:\.[A-Za-z0-9-]+)+")
# A match takes whole digit runs, so starts inside a run need no attempt.
_IP = re.compile(r"(?<![0-9])[0-9]++(?:\.[0-9]+){3}")
_CARD = re.compile(r"[0-9](?:[ -]?[0-9])+")
_PHONE = re.compile(r"\+[0-9][ ().0-9-]+[0-9]")

_LOCAL_PHONE = re.compile(r"(?<![\w+.-])\(?[0-9]{3}\)?[ .-][0-9]{3}[ .-][0-9]{4}(?![\w-])")
_TOKEN = re.compile(r"(?<![A-Za-z0-9_/+-])[A-Za-z0-9_/+-]{12,}+")
_ANNOUNCING = r"(?:password|passwd|pwd|secret|token|api[ _-]?key|access[ _-]?key|credential|phone|tel|call|mobile|fax)"
# Shorter tokens count only after an announcing word or an assignment.
_SHORT = re.compile(rf"(?:[=:]\s*+[\"']?|{_ANNOUNCING}[^A-Za-z0-9_/+-]++)(?=([A-Za-z0-9_/+-]{{1,11}}+)(?![A-Za-z0-9_/+-]))", re.I)
_SECRET_SHAPE = re.compile(r"(?:AKIA|ASIA)[0-9A-Z]{16}|gh[pousr]_\w{30,}|sk[-_]\w{16,}|xox[abp]-[\w-]{10,}|[0-9a-f]{16,}|eyJ[\w-]{10,}")
_ANNOUNCED = re.compile(rf"{_ANNOUNCING}\W*$", re.I)
_ASSIGNED = re.compile(r"[=:]\s*[\"']?$")
# Kind, votes and shape of a short word.
_PLAIN = "1,0,0,0,0,0,0,1"


def luhn(digits: str) -> bool:
    double = (0, 2, 4, 6, 8, 1, 3, 5, 7, 9)
    numbers = [int(d) for d in reversed(digits)]
    return (sum(numbers[::2]) + sum(double[d] for d in numbers[1::2])) % 10 == 0


def _emails(text: str) -> Iterator[tuple[int, int]]:
    """Domains are searched and the local part read backwards, which stays linear on long words."""
    free = 0
    for m in _DOMAIN.finditer(text):
        begin = m.start()
        while begin > free and text[begin - 1] in _LOCAL:
            begin -= 1
        if begin < m.start():
            free = m.end()
            yield begin, free


def base_spans(text: str) -> list[tuple[str, int, int]]:
    """(kind, start, end) by pattern, by kind, then start."""
    spans = [("email", a, b) for a, b in _emails(text)] if "@" in text else []
    spans += [("ip", *m.span()) for m in _IP.finditer(text) if all(len(p.lstrip("0")) < 4 and int(p.lstrip("0") or 0) <= 255 for p in m[0].split("."))]
    for m in _CARD.finditer(text):
        digits = re.sub("[ -]", "", m[0])
        if 13 <= len(digits) <= 19 and luhn(digits):
            spans.append(("card", *m.span()))
    if "+" in text:
        spans += [("phone", *m.span()) for m in _PHONE.finditer(text) if 9 <= sum(c in "0123456789" for c in m[0]) <= 15]
    return spans


class Covered:
    """Spans that may overlap, searched by position."""

    def __init__(self, spans: Iterable[tuple[int, int]]):
        self.begins, self.ends = [], []
        for a, b in sorted(spans):
            if self.ends and a < self.ends[-1]:
                self.ends[-1] = max(self.ends[-1], b)
            else:
                self.begins.append(a)
                self.ends.append(b)

    def touches(self, start: int, end: int) -> bool:
        at = bisect_right(self.ends, start)
        return at < len(self.begins) and self.begins[at] < end


def _candidates(text: str, taken: list[tuple[str, int, int]]) -> Iterator[tuple[int, int, int, tuple[int, ...], tuple[int, ...]]]:
    """(kind, start, end, votes, shape) of further spans that touch no pattern span.

    Long plain words come too, mostly without votes: they show the labelers
    what ordinary text looks like.
    """
    phones = [m.span() for m in _LOCAL_PHONE.finditer(text)]
    short = [m.span(1) for m in _SHORT.finditer(text)]
    found = [(0, *p) for p in phones] + [(1, *m.span()) for m in _TOKEN.finditer(text)]
    local, pattern = Covered(phones), Covered((a, b) for _, a, b in taken)
    found += [(1, a, b) for a, b in short if not local.touches(a, b)]
    for kind, start, end in found:
        span = text[start:end]
        digits = sum(map(span.count, "0123456789"))
        if pattern.touches(start, end):
            continue
        before = text[max(0, start - 24) : start]
        upper, lower = any(c.isupper() for c in span), any(c.islower() for c in span)
        card = digits == len(span) <= 19 and luhn(span)
        votes = (
            int(kind == 0 or card or digits < len(span) and bool(_SECRET_SHAPE.fullmatch(span))), int(bool(_ANNOUNCED.search(re.sub(r"[=:\"'\s]+$", "", before)))),
            int(bool(_ASSIGNED.search(before))), int(kind == 0 or card or 0 < digits < len(span)),
        )
        mixed = int(digits < len(span)) + int(upper and lower)
        yield kind, start, end, votes, (min(len(span) // 8, 6), 4 * digits // len(span), mixed)


def reliabilities(votes: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two-class expectation-maximisation over vote patterns.

    Returns each pattern's probability of personal data, and per class and
    labeler the chance of a vote.  It starts from the share of votes, more votes
    meaning personal data, and ends when no probability moves.
    """
    chance = np.clip(votes.mean(axis=1), 0.1, 0.9)
    for _ in range(500):
        weight = np.stack([(1 - chance) * counts, chance * counts])
        prior = (weight.sum(axis=1) + 1) / (counts.sum() + 2)
        vote = (weight @ votes + np.array([[0.2], [0.8]]) * 2) / (weight.sum(axis=1, keepdims=True) + 2)
        logs = np.log(prior)[:, None] + np.log(vote) @ votes.T + np.log(1 - vote) @ (1 - votes.T)
        after = 1 / (1 + np.exp(np.clip(logs[0] - logs[1], -700, 700)))
        if np.abs(after - chance).max() < 1e-9:
            break
        chance = after
    return after, vote


def _inputs(kind: np.ndarray, votes: np.ndarray, shape: np.ndarray) -> np.ndarray:
    return np.column_stack([np.ones(len(kind)), kind, votes, shape[:, 0] / 6, shape[:, 1] / 4, shape[:, 2] / 2])


def learn_classifier(docs: DataFrame, text_col: str = "text") -> np.ndarray:
    """Weights of the span classifier, learned from all texts without labels.

    Candidates are counted per kind, votes and shape, and all other words as
    plain ones without votes: how rarely ordinary words are announced or
    assigned is what gives those votes their weight.  So the table that reaches
    the driver has a fixed bound however large the corpus is.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen: Counter[str] = Counter()
        for batch in batches:
            for text in batch.column("text").to_pylist():
                if text:
                    found = [",".join(map(str, (kind, *votes, *shape))) for kind, _, _, votes, shape in _candidates(text, base_spans(text))]
                    seen.update(found)
                    seen[_PLAIN] += max(0, len(text.split()) - len(found))
        yield pa.RecordBatch.from_arrays([pa.array(seen.keys(), pa.string()), pa.array(seen.values(), pa.int64())], ["pattern", "n"])

    rows = docs.select(F.col(text_col).alias("text")).mapInArrow(count, "pattern string, n long").groupBy("pattern").agg(F.sum("n").alias("n")).orderBy("pattern").collect()
    if not rows:
        return np.zeros(9)
    table = np.array([[int(x) for x in r["pattern"].split(",")] for r in rows])
    counts = np.array([r["n"] for r in rows], float)
    kind, votes, shape = table[:, 0], table[:, 1:5], table[:, 5:]
    chance, _ = reliabilities(votes, counts)
    # Each pattern counts by the root of its frequency, so that plain words don't drown the rest.
    return _fit_soft(_inputs(kind, votes, shape), chance, np.sqrt(counts))


def _fit_soft(x: np.ndarray, chance: np.ndarray, scale: np.ndarray) -> np.ndarray:
    """Logistic regression on probabilities, by Newton's method."""
    weights = np.zeros(x.shape[1])
    for _ in range(100):
        p = 1 / (1 + np.exp(-x @ weights))
        hessian = (x * (scale * p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(weights))
        step = np.linalg.solve(hessian, x.T @ (scale * (chance - p)) - 0.1 * weights)
        weights += step
        if np.abs(step).max() < 1e-8:
            break
    return weights


def all_spans(text: str, weights: np.ndarray) -> tuple[list[tuple[str, int, int]], list[tuple[str, int, int]]]:
    """(pattern spans, spans that the classifier adds)."""
    base = base_spans(text)
    found = [f for f in _candidates(text, base) if any(f[3])]
    if not found:
        return base, []
    kind, votes, shape = (np.array([f[i] for f in found]) for i in (0, 3, 4))
    accept = 1 / (1 + np.exp(-_inputs(kind, votes, shape) @ weights)) > MIN_CHANCE
    return base, sorted((MORE_KINDS[f[0]], f[1], f[2]) for f, ok in zip(found, accept) if ok)


def find_personal_data(docs: DataFrame, text_col: str = "text", into: str = "personal") -> DataFrame:
    """``docs`` plus a struct ``into``, in place of a column of that name: ``base`` and ``more`` spans, and the ``masked`` text.

    Spans are (kind, start, end) in code points, end exclusive, by kind, then
    start.  In the masked text each span is its kind in angle brackets.  Null
    texts have no spans and stay null.
    """
    ship_package(docs.sparkSession)
    weights = learn_classifier(docs, text_col)
    span = "array<struct<kind:string,start:long,end:long>>"

    @F.pandas_udf(f"struct<base:{span},more:{span},masked:string>")
    def find(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            rows = []
            for text in part:
                base, more = all_spans(text, weights) if text else ([], [])
                rows.append((_structs(base), _structs(more), mask(text, base + more) if text else text))
            yield pd.DataFrame(rows, columns=["base", "more", "masked"])

    return docs.withColumn(into, find(F.col(text_col)))


def _structs(spans: list[tuple[str, int, int]]) -> list[dict]:
    return [{"kind": k, "start": a, "end": b} for k, a, b in spans]


def mask(text: str, spans: list[tuple[str, int, int]]) -> str:
    """Replace the spans by their kinds; of overlapping spans the first names the whole."""
    parts, at, open_kind = [], 0, ""
    for kind, a, b in sorted(spans, key=lambda s: (s[1], -s[2])):
        if open_kind and a < at:
            at = max(at, b)
            continue
        if open_kind:
            parts.append(f"<{open_kind.upper()}>")
        parts.append(text[at:a])
        open_kind, at = kind, b
    if open_kind:
        parts.append(f"<{open_kind.upper()}>")
    return "".join([*parts, text[at:]])
