"""Quality, language-model and toxicity scores."""

from __future__ import annotations

import math
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.context_mixing import huffman, score_texts
from panelcast.llm.quality import judge_quality
from panelcast.llm.toxicity import FuzzyLexicon, evidence, score_toxicity
from tests.llm import reference
from tests.llm.conftest import prose


def test_repetition_counts(odd_docs, odd_texts):
    rows = judge_quality(odd_docs).select("doc_id", "quality.*").collect()
    got = {r["doc_id"]: (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"], r["base_failed"]) for r in rows}
    assert got == {i: reference.repetition(t) for i, t in odd_texts}
    kept = {r["doc_id"] for r in rows if r["kept"]}
    assert 10 in kept and 21 not in kept and 6 not in kept


def test_repeated_lines_fail(spark):
    line = prose(1, 12)
    text = "\n".join([prose(2, 60), line, prose(3, 60), line])
    docs = spark.createDataFrame([(1, text), (2, "\n".join(prose(9, 4) for _ in range(20)))], "doc_id long, text string")
    rows = {r["doc_id"]: r["quality"] for r in judge_quality(docs).collect()}
    assert rows[1]["n_dup_lines"] == 1 and rows[1]["kept"]
    assert rows[2]["n_dup_lines"] == 19 and not rows[2]["kept"]


@pytest.mark.parametrize("known_words", [5, 10_000])
def test_word_count_scores_are_exact(odd_docs, odd_texts, known_words):
    train = {i for i, _ in odd_texts if i % 3}
    docs = odd_docs.unionByName(odd_docs.where("doc_id = 12")).repartition(2)
    rows = score_texts(docs, F.col("doc_id") % 3 != 0, known_words=known_words).collect()
    texts = [*odd_texts, (0, dict(odd_texts)[12])]
    expected = reference.word_count_scores(texts, train | {0})
    assert len(rows) == len(odd_texts) + (12 in dict(odd_texts))
    if 12 % 3 == 0:
        expected = reference.word_count_scores(odd_texts, train)
    for r in rows:
        tokens, known, total, base = expected[r["doc_id"]]
        assert (r["n_tokens"], r["n_known"], r["train_tokens"]) == (tokens, known, total)
        assert math.isclose(r["base_score"], base, rel_tol=1e-9)
        assert r["score"] < 0


def test_model_beats_word_counts_on_held_out_texts(spark):
    """Two made-up languages: the words before tell which one a text is in."""
    rng = random.Random(4)
    tongues = [[prose(s * 1000 + i, 1) + "xy"[s] for i in range(300)] for s in (0, 1)]
    common = [["aa", "ab", "ac"], ["ba", "bb", "bc"]]
    rows = []
    for i in range(600):
        t = i % 2
        rows.append((i, " ".join(rng.choice(common[t]) if rng.random() < 0.4 else rng.choice(tongues[t]) for _ in range(80))))
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    held = score_texts(docs, F.col("doc_id") % 7 != 2).where("doc_id % 7 = 2").agg(F.sum("score"), F.sum("base_score")).first()
    assert held[0] > held[1] + 0.15 * 80 * 85


def test_huffman_codes_are_complete():
    first, sizes, nodes, bits = huffman([5, 1, 1, 7, 3])
    assert math.isclose(sum(2.0**-s for s in sizes), 1.0)
    assert len({(tuple(nodes[a : a + n]), tuple(bits[a : a + n])) for a, n in zip(first, sizes)}) == 5
    assert sizes[3] <= sizes[1]


def test_scores_without_training_rows(odd_docs):
    rows = score_texts(odd_docs, F.lit(False)).collect()
    assert all(r["train_tokens"] == 0 and r["n_known"] == 0 and np.isfinite(r["score"]) for r in rows)


def edits(a: str, b: str) -> int:
    row = list(range(len(b) + 1))
    for i, x in enumerate(a, 1):
        last, row = row, [i]
        for j, y in enumerate(b, 1):
            row.append(min(last[j] + 1, row[-1] + 1, last[j - 1] + (x != y)))
    return row[-1]


def test_automaton_finds_exactly_what_is_within_one_edit():
    rng = random.Random(2)
    terms = {"".join(rng.choices("abc", k=rng.randint(3, 7))): 1.0 for _ in range(25)}
    lexicon = FuzzyLexicon({t.encode(): w for t, w in terms.items()})
    for _ in range(3000):
        token = "".join(rng.choices("abc", k=rng.randint(1, 8)))
        found = any(token == t or (len(t) >= 5 and edits(token, t) <= 1) for t in terms)
        assert (lexicon.weight(token.encode()) > 0) == found, token


def test_stems_and_quotation():
    lexicon = FuzzyLexicon({b"blorgh": 1.0, b"znark*": 0.9})
    assert lexicon.weight(b"znarkification") == 0.9 and lexicon.weight(b"znar") == 0
    abuse, quoted = evidence("you blorgh go away", lexicon, {}), evidence('they said "blorgh" is a word', lexicon, {})
    assert abuse[0] > 1 > quoted[0] > 0


def test_toxic_texts_are_learned(spark):
    """Made-up insults stand in for real ones."""
    rng = random.Random(1)
    rows = []
    for i in range(400):
        words = prose(i, 60).split()
        if i % 4 == 0:
            for _ in range(2):
                words[rng.randrange(60)] = rng.choice(["blorgh", "znarkle", "quimbus"])
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    rows += [(1000, "well you blorrgh and znarkel " + prose(7, 30), None), (1001, None, None), (1002, "", 1)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scored = {r["doc_id"]: r["score"] for r in score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), F.col("doc_id") % 3 != 0).collect()}
    held = [(scored[i] >= 0.3) == bool(t) for i, _, t in rows if i < 1000 and i % 3 == 0]
    assert np.mean(held) > 0.97 and scored[1000] >= 0.3 and scored[1001] < 0.3 and len(scored) == len(rows)
    assert {r["score"] for r in score_toxicity(table.drop("toxic"), table.select("doc_id", "toxic"), F.lit(False)).collect()} == {0.5}
