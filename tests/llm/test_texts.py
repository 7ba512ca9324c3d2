"""Benchmark overlaps, personal data, page texts, web archives, source mix and the whole pipeline."""

from __future__ import annotations

import base64
import hashlib
import random
import time
from itertools import combinations

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from panelcast.llm import mixing
from panelcast.llm.decontaminate import benchmark_overlaps, build_seeds, drop_contaminated, find_overlaps
from panelcast.llm.html_text import main_text
from panelcast.llm.mixing import mix_sources, write_out_mix
from panelcast.llm.pii import Covered, base_spans, find_personal_data, mask, reliabilities
from panelcast.llm.storage import stored
from panelcast.llm.warc import read_archives, write_archives
from panelcast.session import scratch_path
from tests.llm import reference
from tests.llm.conftest import prose


def test_changed_words_do_not_hide_a_benchmark_passage(spark, odd_docs):
    items = {1: prose(50, 30), 2: prose(51, 16), 3: prose(52, 7), 4: None, 5: "two words", 6: prose(53, 60)}
    changed = items[1].upper().split()
    for i in (4, 11, 19, 26):
        changed[i] = "other"
    part = " ".join(items[6].split()[20:40])
    rows = [(101, f"{prose(60, 40)} {' '.join(changed)}, {prose(61, 9)}"), (102, items[2]), (103, f"({items[3]})."), (104, f"{prose(62, 8)} {part}"), (105, None), (106, prose(63, 300))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    benchmark = spark.createDataFrame([*items.items()], "item_id long, text string")
    found = {(r["doc_id"], r["item_id"]): (r["first_word"], r["n_words"], r["n_equal"]) for r in benchmark_overlaps(docs, benchmark).collect()}
    assert found == {(101, 1): (40, 26, 23), (102, 2): (0, 16, 16), (103, 3): (0, 7, 7), (104, 6): (8, 20, 20)}
    assert {r["doc_id"] for r in drop_contaminated(docs, benchmark).collect()} == {105, 106}
    assert drop_contaminated(odd_docs, benchmark).count() == odd_docs.count()
    assert benchmark_overlaps(docs, benchmark.where("false")).count() == 0


@pytest.mark.parametrize(
    ("item_words", "copied", "changed"),
    [(5, 5, 1), (6, 6, 1), (7, 7, 1), (8, 8, 1), (9, 9, 1), (10, 10, 2), (11, 11, 2), (12, 12, 2), (13, 13, 2), (15, 15, 1), (15, 15, 3), (40, 13, 2), (40, 15, 3), (40, 20, 4)],
)
def test_any_fifth_of_the_words_may_be_changed(item_words, copied, changed):
    item = [f"w{i}" for i in range(item_words)]
    begin = (item_words - copied) // 2
    texts = []
    for places in combinations(range(copied), changed):
        words = item[begin : begin + copied]
        for i in places:
            words[i] = "other"
        texts.append(" ".join(["before", *words, "after"]).encode())
    assert [f[0] for f in find_overlaps(texts, build_seeds([(1, " ".join(item))]))] == list(range(len(texts)))


def test_pattern_spans_match_plain_search():
    """Random strings over the characters that the patterns care about; no real data."""
    rng = random.Random(8)
    parts = ["a", "b.c", "@", ".", "-", " ", "(", ")", "+", "1", "23", "456", "255", "4111111111111111", "a.b@c.de_f@g.hi", "+1 (555) 010-9999", "1.2.3.4", "\n", "é", "_"]
    for _ in range(4000):
        text = "".join(rng.choices(parts, k=rng.randint(1, 14)))
        assert base_spans(text) == reference.personal_data(text), text
    assert base_spans("a" * 1_000_000 + " " + "1" * 1_000_000) == []


def test_secrets_are_learned_from_votes(spark):
    """Made-up credentials."""
    rows = [(i, f"{prose(i, 40)} plaincompoundword password={hashlib.md5(str(i).encode()).hexdigest()} mail a{i}@example.com end") for i in range(30)]
    rows += [(100, None), (101, ""), (102, f"{prose(3, 20)} and call +1 (555) 010-9999")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["doc_id"]: r["personal"] for r in find_personal_data(docs).collect()}
    assert all([s["kind"] for s in found[i]["more"]] == ["secret"] and [s["kind"] for s in found[i]["base"]] == ["email"] for i in range(30))
    assert found[0]["masked"].endswith("plaincompoundword password=<SECRET> mail <EMAIL> end")
    assert found[100]["masked"] is None and found[101]["masked"] == "" and found[102]["masked"].endswith("call <PHONE>")


def test_announced_secrets_of_any_length_and_letters_only(spark):
    """Made-up credentials among much ordinary text, which shows how rare announced words are."""
    secrets = ["correcthorsebattery", "hunter2", "opensesame", "Ab3" * 300]
    rows = [(i, f"{prose(i, 1000)} plaincompoundword password={hashlib.md5(str(i).encode()).hexdigest()} end") for i in range(30)]
    rows += [(100 + i, f"{prose(i, 20)} password={s} end") for i, s in enumerate(secrets)]
    rows += [(200 + i, f"{prose(i, 20)} please call everybody now. Note: nothing extraordinary, and call me") for i in range(10)]
    found = {r["doc_id"]: r["personal"]["masked"] for r in find_personal_data(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert all(found[100 + i].endswith(" password=<SECRET> end") for i in range(len(secrets)))
    assert all(found[i] == text for i, text in rows if i >= 200)


def test_touching_spans_are_found_by_position():
    rng = random.Random(4)
    for _ in range(200):
        spans = [(a, a + rng.randint(1, 9)) for a in rng.choices(range(60), k=rng.randint(0, 8))]
        covered = Covered(spans)
        for start in range(70):
            end = start + rng.randint(1, 5)
            assert covered.touches(start, end) == any(a < end and start < b for a, b in spans)


def test_masking_joins_overlapping_spans():
    assert mask("abcdefghij", [("ip", 1, 4), ("card", 3, 6), ("phone", 8, 9)]) == "a<IP>ghi<PHONE>j".replace("ghi", "gh")


def test_reliabilities_of_simulated_labelers():
    rng = np.random.default_rng(3)
    truth = rng.random(20_000) < 0.3
    right = np.array([0.95, 0.8, 0.7, 0.9])
    votes = np.where(rng.random((20_000, 4)) < right, truth[:, None], ~truth[:, None]).astype(int)
    patterns, counts = np.unique(votes, axis=0, return_counts=True)
    _, vote = reliabilities(patterns, counts.astype(float))
    assert np.allclose(vote[1], right, atol=0.03) and np.allclose(vote[0], 1 - right, atol=0.03)


PAGE = """<!DOCTYPE html><html><head><title>T</title><style>p{}</style><script>var t="</p>";</script></head><body>
<header class="top"><a href="/">Home</a></header><nav><ul><li><a href="/a">Menu one</a></li></ul></nav>
<div class="cookie-notice">We use cookies on this site and would like your consent for that.</div>
<%s><h1>The  title &amp; more</h1><p>First <b>bold</b>&nbsp;part<br>goes on.<p>Second part, left open
<ul><li>item one<li>item two</ul><aside>Read this too</aside><div class="ad">Buy things</div></%s>
<section id="comments"><p>A reader comment that is rather long, longer than the text itself, and goes on and on.</p></section>
<form><input><button>Send</button></form><footer>&copy; someone</footer></body></html>"""


@pytest.mark.parametrize("tag", ["article", "main", "div"])
def test_page_text_without_furniture(tag):
    assert main_text(PAGE % (tag, tag)) == "The title & more\nFirst bold part goes on.\nSecond part, left open\nitem one\nitem two"


LAYOUTS = {
    "site header and sidebar by class": "<div id='header'>My site</div><div class='layout has-sidebar'><div class='entry-header'><h1>Budget</h1></div>"
    "<div class='content'>%s</div><div class='sidebar'>side</div></div><div class='comments'><p>first!</p></div>",
    "comments marked up as articles": "<main><article class='post'><header><h1>Budget</h1></header>%s"
    "<section><article class='comment'><p>nice words</p></article></section></article></main>",
    "text beside a single article": "<div class='x'>Hello there reader</div><article><h1>Budget</h1>%s</article>",
    "broken markup": "<![ x]><![endif]--><article><h1>Budget</h1>%s</article><!-- never closed <p>hidden</p>",
}


@pytest.mark.parametrize("layout", LAYOUTS)
def test_layouts_give_the_article_alone(layout):
    text = ["The council agreed on the new budget after a long debate.", "Schools and roads come first next year."]
    html = LAYOUTS[layout] % "".join(f"<p>{t}</p>" for t in text)
    assert main_text(f"<html><body>{html}</body></html>") == "\n".join(["Budget", *text])


def test_text_beside_a_teaser_article_is_kept():
    text = [f"{prose(i, 40)}." for i in range(3)]
    teaser = "<article><h2>More news</h2><p><a href='/b'>A short teaser</a></p></article>"
    html = f"<html><body><div><h1>Budget</h1>{''.join(f'<p>{t}</p>' for t in text)}</div>{teaser}</body></html>"
    assert main_text(html) == "\n".join(["Budget", *text])


def test_thin_text_of_an_article_stays_and_its_link_lists_go():
    links = "".join(f"<li><a href='/{i}'>Link {i}</a></li>" for i in range(5))
    html = f"<article><h1>Budget</h1><div><p>{prose(1, 300)}</p><p>{prose(2, 300)}</p></div><p>So <i>it</i> ends.</p><ul>{links}</ul></article>"
    assert main_text(html) == "\n".join(["Budget", prose(1, 300), prose(2, 300), "So it ends."])


@pytest.mark.parametrize("name, kept", [
    ("ad-free content", True), ("share-price", True), ("article_body", True), ("no-sidebar", True),
    ("ad", False), ("site-footer", False), ("cookie-bar", False), ("x comment-list", False), ("ad-slot-3", False),
])
def test_class_names_count_as_a_whole(name, kept):
    html = f"<article><h1>Budget</h1><p>{prose(1, 60)}</p><div class='{name}'><p>{prose(2, 60)}</p></div></article>"
    assert main_text(html) == "\n".join(["Budget", prose(1, 60), *[prose(2, 60)] * kept])


def test_stray_end_tags_do_not_slow_deep_pages():
    deep = "<p>Start" + "<span>x</i></b>" * 20_000
    begin = time.process_time()
    assert main_text(f"<article>{deep}</article>") == "Start" + "x" * 20_000
    assert time.process_time() - begin < 5


@pytest.mark.parametrize("html", [None, "", "<", "<html></html>", "<script>x", "<nav>menu</nav>"])
def test_pages_without_text(html):
    assert main_text(html) in ("", "<")


def test_archives_round_trip(spark):
    fake = "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:page:999>\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n"
    pages = {1: "<p>a</p>", 2: "<p>b</p>", 3: "<p>a</p>", 4: None, 5: "", 6: f"before {fake}{fake} after", 7: "WARC/1.1\r\n", 8: "é" * 1000, 9: "x\r\n\r\n", 10: fake}
    rows = [(i, None if i == 2 else f"http://host/{i}", h) for i, h in pages.items()]
    table = spark.createDataFrame(rows, "page_id long, url string, html string")
    path = scratch_path(spark, "test-archives")
    write_archives(table.coalesce(1), path, compression="none")
    got = {int(r["record_id"]): r for r in read_archives(spark, path).collect()}
    assert set(got) == set(pages)
    for i, html in pages.items():
        payload = (html or "").encode()
        first = min(j for j, h in pages.items() if (h or "") == (html or ""))
        r = got[i]
        assert (r["payload_bytes"], r["payload_digest"]) == (len(payload), base64.b32encode(hashlib.sha1(payload).digest()).decode())
        assert (r["record_type"], r["refers_to"], r["intact"]) == (("response", None, True) if i == first else ("revisit", str(first), None))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "700")
    try:
        split = {int(r["record_id"]): r for r in read_archives(spark, path).collect()}
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert split == got


@pytest.mark.parametrize("broadcast_bytes", [0, 1 << 24])
def test_mix_meets_targets(spark, monkeypatch, broadcast_bytes):
    monkeypatch.setattr(mixing, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(6)
    rows = [(i, " ".join(["w"] * int(rng.lognormvariate(4, 1))), rng.choice(["a", "a", "a", "b", None, "c"])) for i in range(3000)]
    rows += [(9000, None, "a"), (9001, "", None), (9002, "one two", "tiny")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    found = {r["doc_id"]: r for r in mix_sources(docs).collect()}
    assert len(found) == len(rows)
    total, sums = sum(r["size"] for r in found.values()), {}
    for i, text, source in rows:
        r = found[i]
        assert r["size"] == len((text or "").split()) and r["taken"] <= 2 * r["size"]
        s = sums.setdefault(source, [r["source_size"], r["target"], 0])
        s[2] += r["taken"]
    assert abs(sum(s[1] for s in sums.values()) - 1.5 * total) < 1e-6 * total
    for size, target, taken in sums.values():
        assert target <= 2 * size * (1 + 1e-12) and abs(taken - target) <= max(3, 0.002 * target)
    level = [sums["a"][1] / 3, sums["b"][1], sums["c"][1] / 2]
    free = [x for x, s in zip(level, "abc") if sums[s][1] < 2 * sums[s][0] * (1 - 1e-9)]
    assert max(free) - min(free) < 1e-6 * max(free)
    assert {(r["doc_id"], r["copies"]) for r in mix_sources(docs.repartition(5)).collect()} == {(i, r["copies"]) for i, r in found.items()}
    assert write_out_mix(docs).count() == sum(r["copies"] for r in found.values())
    assert mix_sources(docs.where("false")).count() == 0


def test_pipeline_keeps_clean_documents(spark, data_root, odd_docs):
    data_dir = str(data_root / "sf0.001")
    columns = spark.read.parquet(f"{data_dir}/documents.parquet").columns
    docs = odd_docs.select("doc_id", "text", "lang", "source", F.length("text").cast("long").alias("n_chars"))
    for _, stage in corpus_pipeline.STAGES[:-1]:
        docs = stored(stage(spark, docs, data_dir), "stage")
        assert docs.columns == columns
    assert {r["doc_id"] for r in docs.collect()} == {*range(10, 20), 1, 3, 4, 5, 22, 24}
    mixed = corpus_pipeline.STAGES[-1][1](spark, docs, data_dir)
    assert {r["doc_id"] for r in mixed.collect()} <= {r["doc_id"] for r in docs.collect()}


def test_stages_keep_columns_whose_names_they_use_themselves(spark):
    rows = [(i, prose(300 + i, 40), "mine", "too", 1) for i in range(3)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string, personal string, n_chars long")
    for stage in (corpus_pipeline.keep_quality, corpus_pipeline.mask_personal_data):
        kept = stage(spark, docs, "")
        assert kept.columns == docs.columns
        assert {(r["doc_id"], r["quality"], r["personal"]) for r in kept.collect()} == {(i, "mine", "too") for i in range(3)}
