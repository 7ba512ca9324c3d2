"""Quality rules on repetition: how much of a text lies in repeated passages.

Rolling hashes of several n-gram lengths find the n-grams that stand earlier in
the same text; the characters they cover, and the characters of repeated lines,
are measured against the text's word characters.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from panelcast.llm.words import Words, as_bytes, groups, mix, rolling
from panelcast.session import ship_package

SYMBOLS = b"#*$%&|<>"
MIN_WORDS = 10
REPEAT_WORDS = 5
MAX_REPEAT_WORDS_PERCENT = 20
MAX_LINE_SHARE = 0.2
#: Largest share of characters inside n-grams that occurred earlier in the text, per n.
MAX_NGRAM_SHARE = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}

_SYMBOL = np.isin(np.arange(256), np.frombuffer(SYMBOLS, np.uint8))
_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "dup_line_chars", "n_repeat_words")


def _per_text(words: Words, per_word: np.ndarray) -> np.ndarray:
    total = np.concatenate(([0], np.cumsum(per_word)))
    return total[words.first + words.counts] - total[words.first]


def _covered(begins: np.ndarray, n: int, total: int) -> np.ndarray:
    """Which of ``total`` words lie in a window of ``n`` words that begins at one of ``begins``."""
    change = np.bincount(begins, minlength=total + 1) - np.bincount(begins + n, minlength=total + n + 1)[: total + 1]
    return np.cumsum(change)[:total] > 0


def repeated_lines(text: bytes) -> tuple[int, int]:
    """Number and characters of lines with a word that equal an earlier line."""
    lines = text.split(b"\n")
    if len(set(lines)) == len(lines):
        return 0, 0
    seen: set[bytes] = set()
    count = chars = 0
    for line in lines:
        if line in seen:
            count += 1
            chars += sum(len(w.decode("utf-8", "replace")) for w in line.split())
        elif line.strip():
            seen.add(line)
    return count, chars


def measure(texts: list[bytes]) -> dict[str, np.ndarray]:
    """The counts of each text, and the covered characters per n-gram length."""
    words = Words(texts)
    data = np.frombuffer(words.buffer, np.uint8)
    total = len(words.hashes)
    letters = np.concatenate(([0], np.cumsum((data & 0xC0) != 0x80)))
    chars = letters[words.ends] - letters[words.starts]
    symbols = np.concatenate(([0], np.cumsum(_SYMBOL[data])))
    lines = np.array([repeated_lines(t) for t in texts], np.int64).reshape(-1, 2)
    out = {
        "n_words": words.counts, "word_chars": _per_text(words, chars),
        "n_symbols": _per_text(words, symbols[words.ends] - symbols[words.starts]),
        "n_dup_lines": lines[:, 0], "dup_line_chars": lines[:, 1],
    }
    salt = mix(words.text_of_word().astype(np.uint64))
    last = np.repeat(words.first + words.counts, words.counts)
    for n in MAX_NGRAM_SHARE:
        begins = np.flatnonzero(np.arange(total) + n <= last)
        keys = (rolling(words.hashes, n)[begins] if len(begins) else np.zeros(0, np.uint64)) + salt[begins]
        _, first, inverse, count = np.unique(keys, return_index=True, return_inverse=True, return_counts=True)
        later = np.ones(len(begins), bool)
        later[first] = False
        out[f"chars_{n}"] = _per_text(words, chars * _covered(begins[later], n, total))
        if n == REPEAT_WORDS:
            out["n_repeat_words"] = _per_text(words, _covered(begins[count[inverse] > 1], n, total))
    return out


def _verdicts(texts: list[bytes]) -> pd.DataFrame:
    found = measure(texts)
    out = pd.DataFrame({c: found[c] for c in _COLUMNS})
    chars = np.maximum(1, out["word_chars"])
    shares = {n: found[f"chars_{n}"] / chars for n in MAX_NGRAM_SHARE}
    out["ngram_share"] = np.max(list(shares.values()), axis=0)
    out["line_share"] = out["dup_line_chars"] / chars
    out["base_failed"] = (out["n_words"] < MIN_WORDS) | (100 * out["n_repeat_words"] > MAX_REPEAT_WORDS_PERCENT * out["n_words"])
    over = np.any([shares[n] > most for n, most in MAX_NGRAM_SHARE.items()], axis=0)
    out["kept"] = ~(out["base_failed"] | over | (out["line_share"] > MAX_LINE_SHARE))
    return out


def judge_quality(docs: DataFrame, text_col: str = "text", into: str = "quality") -> DataFrame:
    """``docs`` plus a struct column ``into`` with the counts and verdicts; it replaces a column of that name.

    ``base_failed``: fewer than 10 words, or over 20 % of the words in 5-word
    windows that occur twice or more.  ``kept``: not failed, and no share of
    characters in repeated n-grams or repeated lines above its limit.  Null and
    empty texts have no words and fail.  Repeated rows are judged alike, an empty
    table gives an empty one, and other columns pass through unchanged.
    """
    ship_package(docs.sparkSession)
    kinds = "struct<" + ",".join(f"{c}:long" for c in _COLUMNS) + ",ngram_share:double,line_share:double,base_failed:boolean,kept:boolean>"

    @F.pandas_udf(kinds)
    def judge(parts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        for part in parts:
            batch = pa.RecordBatch.from_arrays([pa.array(part, pa.binary())], ["text"])
            yield pd.concat([_verdicts(as_bytes(piece.column(0))) for piece in groups([batch], "text")] or [_verdicts([])])

    return docs.withColumn(into, judge(F.col(text_col).cast("binary")))
