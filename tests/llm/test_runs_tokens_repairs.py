"""Periodic runs, token files and conversation repair against plain Python. All texts and chat turns are made up."""

from __future__ import annotations

import hashlib
import random
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.conversation_repair import _code, _MEANING, cheapest_edits, repair_conversations
from panelcast.llm.jobs import conversation_repair_report, word_run_report
from panelcast.llm.token_files import TokenFile, WordEncoder, decode_block, encode_block, read_token_files, write_token_files
from panelcast.llm.word_runs import SquareCatchers, collapse, find_word_runs, text_runs
from panelcast.session import scratch_path


def all_runs(words: list[bytes], exponent: int, least: int) -> list[tuple[int, int, int]]:
    found = {}
    for q in range(1, len(words) // 2 + 1):
        begin = 0
        for i in range(len(words) - q + 1):
            if i + q == len(words) or words[i] != words[i + q]:
                if i - begin >= q:
                    found.setdefault((begin, i - begin + q), q)
                begin = i + 1
    return sorted((a, n, q) for (a, n), q in found.items() if n >= max(least, exponent * q))


def test_runs_equal_a_search_over_all_periods():
    rng = random.Random(5)
    for _ in range(150):
        texts = []
        for _ in range(rng.randint(0, 5)):
            words = rng.choices(["a", "b", "c", "d"][: rng.randint(1, 4)], k=rng.randint(0, 90))
            a, p = rng.randrange(len(words) + 1), rng.randint(1, 15)
            texts.append(" ".join(words[:a] + (words[a : a + p] * 20)[: len(words) - a]).encode())
        for exponent, least in ((4, 6), (2, 2)):
            _, found = text_runs(texts, exponent, least)
            assert [[tuple(r) for r in runs.tolist()] for runs in found] == [all_runs(t.split(), exponent, least) for t in texts]


def test_runs_do_not_depend_on_how_words_arrive():
    rng = np.random.default_rng(2)
    words = np.concatenate([rng.integers(1, 4, 200), np.tile(rng.integers(1, 9, 13), 12), rng.integers(1, 3, 90)]).astype(np.uint64)
    whole, single = SquareCatchers(len(words)), SquareCatchers(len(words))
    whole.append(words)
    for word in words:
        single.append(np.array([word]))
    assert len(whole.runs()) > 50 and np.array_equal(whole.runs(), single.runs())


def test_run_report_on_odd_rows(spark, odd_docs):
    text = "keep this " + "on and on " * 5 + "then stop"
    rows = [("x", text), ("x", text), ("long", "spam " * 50_000), (None, None), ("blank", " \n")]
    docs = spark.createDataFrame(rows, "doc_id string, text string")
    got = {r["doc_id"]: r for r in word_run_report(docs).collect()}
    assert docs.count() == word_run_report(docs).count()
    run = got["x"]
    assert (run["n_runs"], run["start"], run["length"], run["period"], run["exponent_milli"]) == (1, 2, 15, 3, 5000)
    assert run["runs_sha256"] == hashlib.sha256(b"2,15,3\n").hexdigest()
    assert run["collapsed_sha256"] == hashlib.sha256(b"keep this on and on then stop").hexdigest()
    assert (got["long"]["length"], got["long"]["period"]) == (50_000, 1)
    for name in (None, "blank"):
        assert (got[name]["n_runs"], got[name]["start"], got[name]["collapsed_sha256"]) == (0, None, hashlib.sha256(b"").hexdigest())
    assert find_word_runs(odd_docs).count() == odd_docs.count() and find_word_runs(docs.where("false")).count() == 0
    assert collapse([], np.zeros((0, 3), np.int64)) == b""


def test_blocks_keep_every_value():
    rng = np.random.default_rng(1)
    for high in (0, 1, 255, 50_000, 2**32 - 1):
        for n in (1, 7, 1024):
            values = rng.integers(0, high // 8 + 1, n).astype(np.uint32)
            values[rng.random(n) < 0.05] = high
            data = encode_block(values)
            again, end = decode_block(b"??" + data, 2)
            assert end == len(data) + 2 and np.array_equal(values, again)


@pytest.fixture(scope="module")
def tokenizer_file(tmp_path_factory):
    """A tokenizer of whole words."""
    from tokenizers import Tokenizer, models, pre_tokenizers

    words = {w: i for i, w in enumerate(["?", ".", "same", "words", "here", "One", "Two"])} | {"rare": 48_000}
    tokenizer = Tokenizer(models.WordLevel(words, unk_token="?"))
    tokenizer.pre_tokenizer = pre_tokenizers.WhitespaceSplit()
    tokenizer.add_special_tokens(["<end>"])
    path = tmp_path_factory.mktemp("tokenizer") / "words.json"
    tokenizer.save(str(path))
    return str(path)


def test_token_files_give_back_all_ids_in_order(spark, odd_docs, odd_texts, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer, path = Tokenizer.from_file(tokenizer_file), scratch_path(spark, "tokens")
    rows = odd_docs.select("doc_id", "text").union(spark.createDataFrame([(None, "same rare"), (9, "One Two three")], "a long, b string"))
    write_token_files(rows, path, tokenizer_file)
    found = sorted(read_token_files(spark, path).collect(), key=lambda r: r["start"])
    texts = sorted([*odd_texts, (None, "same rare"), (9, "One Two three")], key=lambda r: (r[0] is not None, r[0] or 0))
    expected, start = [], 0
    for doc_id, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((doc_id, start, len(ids), np.array(ids, "<u4").tobytes()))
        start += len(ids)
    assert [tuple(r) for r in found] == expected
    contents = spark.read.format("binaryFile").load(path).select("content").collect()
    file = max((TokenFile(bytes(r["content"])) for r in contents), key=lambda f: f.n_ids)
    assert np.array_equal(file.ids(0, file.n_ids)[1500:2100], file.ids(1500, 2100))


def test_words_apart_give_the_same_ids(odd_texts, tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(tokenizer_file)
    texts = [*(t or "" for _, t in odd_texts), "same<end>words <end> here"]
    expected = [e.ids for e in tokenizer.encode_batch(texts, add_special_tokens=False)]
    for limit in (1, 1 << 20):
        encoder = WordEncoder(tokenizer, limit)
        assert [x.tolist() for text in texts for x in encoder([text])] == expected


def test_words_that_come_again_are_encoded_once(tokenizer_file):
    from tokenizers import Tokenizer

    tokenizer, asked = Tokenizer.from_file(tokenizer_file), []

    class Counted:
        def encode_batch_fast(self, words, **options):
            asked.extend(words)
            return tokenizer.encode_batch_fast(words, **options)

    encoder = WordEncoder(Counted(), 40)
    for i in range(50):
        list(encoder([f"often rare{i}"]))
    assert asked.count("often") == 1 and len(encoder.known) + len(encoder.older) < 20


def test_an_empty_table_gives_no_documents(spark, tokenizer_file):
    path = scratch_path(spark, "tokens")
    write_token_files(spark.createDataFrame([], "doc_id long, text string"), path, tokenizer_file)
    assert read_token_files(spark, path).count() == 0


def best_by_trying_all(turns: str) -> tuple[int, str]:
    sound, best = re.compile(r"(s?(ua)+)?\Z"), (10**6, "")

    def go(i: int, roles: str, cost: int, edits: str, inserted: int) -> None:
        nonlocal best
        if cost > best[0]:
            return
        if i == len(turns):
            best = min(best, (cost, edits)) if sound.match(roles) else best
        else:
            initial, must_go, extra = _MEANING[turns[i]]
            go(i + 1, roles, cost + 2, edits + "D", inserted)
            if not must_go:
                go(i + 1, roles + initial, cost + extra, edits + "K", inserted)
                for role in "ua":
                    go(i + 1, roles + role, cost + extra + 1, edits + "R", inserted)
        for role in "ua" if inserted < 3 else "":
            go(i, roles + role, cost + 5, edits + "I", inserted + 1)

    go(0, "", 0, "", 0)
    return best


def test_edits_are_the_first_of_the_cheapest():
    rng = random.Random(7)
    sound, every = [_code(i, 0) for i in range(3)], [*_MEANING]
    for _ in range(120):
        turns = "".join(rng.choice(sound if rng.random() < 0.7 else every) for _ in range(rng.randint(0, 5)))
        assert cheapest_edits(turns) == best_by_trying_all(turns)


def test_repair_report(spark):
    chats = {
        1: [(0, "system", "Be brief."), (1, "user", "Hello?"), (2, "assistant", "Yes.")],
        2: [(0, "user", "Hello?"), (0, "user", "Hello?"), (3, "assistant", "Yes."), (4, "user", "cut o")],
        3: [(None, "user", None), (5, None, "Who says this?")],
        4: [(0, "assistant", "I was first."), (1, "assistant", "And second.")],
        None: [(0, "user", "No number."), (1, "assistant", "None at all.")],
    }
    rows = [(c, t, r, x, "extra") for c, turns in chats.items() for t, r, x in turns]
    turns = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, id string").repartition(3)
    sha = lambda *lines: hashlib.sha256("\n".join(lines).encode()).hexdigest()
    got = {r["conv_id"]: tuple(r)[1:] for r in conversation_repair_report(turns).collect()}
    assert got == {
        1: (0, 0, 0, 0, 0, 0, "KKK", sha("system:Be brief.", "user:Hello?", "assistant:Yes.")),
        2: (2, 0, 1, 1, 1, 4, "KDKD", sha("user:Hello?", "assistant:Yes.")),
        3: (0, 1, 0, 0, 1, 4, "DD", sha()),
        4: (0, 0, 0, 0, 1, 1, "RK", sha("user:I was first.", "assistant:And second.")),
        None: (0, 0, 0, 0, 0, 0, "KK", sha("user:No number.", "assistant:None at all.")),
    }
    assert conversation_repair_report(turns.where("false")).count() == 0


def test_a_very_long_conversation_is_repaired_whole(spark):
    n = 20_001
    turns = spark.range(n).select(
        F.lit("one").alias("conv_id"), F.col("id").alias("turn"), F.when(F.col("id") % 2 == 0, "user").otherwise("assistant").alias("role"),
        F.concat(F.lit("Turn "), "id", F.lit(".")).alias("text"),
    )
    plans, repaired = repair_conversations(turns)
    plan = plans.first()
    assert (plan["cost"], plan["audit"]) == (2, "K" * (n - 1) + "D")
    places = repaired.select("place", "role").collect()
    assert [r["place"] for r in places] == list(range(n - 1)) and {r["role"] for r in places[::2]} == {"user"}


def test_any_document_id_survives(spark, tokenizer_file):
    path = scratch_path(spark, "tokens")
    write_token_files(spark.createDataFrame([("a\n1", "One"), ('"b"', None)], "doc_id string, text string").coalesce(1), path, tokenizer_file)
    found = read_token_files(spark, path, id_type="string").collect()
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {"a\n1": 2, '"b"': 1}
