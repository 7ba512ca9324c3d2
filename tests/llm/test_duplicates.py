"""Near-duplicate and repeated-passage removal against all-pairs and dictionary versions."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from panelcast.llm.simhash import drop_near_duplicates, near_duplicates, near_links, tile_links
from panelcast.llm.substring_dedup import remove_repeated_passages
from panelcast.llm.words import Words, rolling
from panelcast.operators.components import connected_components
from tests.llm import reference


def test_fingerprints_and_components_match_all_pairs(odd_docs, odd_texts):
    rows = near_duplicates(odd_docs).collect()
    prints = {i: reference.simhash(t) for i, t in odd_texts}
    expected = reference.components(prints)
    assert {r["doc_id"]: r["fingerprint"] % 2**64 for r in rows} == prints
    assert {r["doc_id"]: r["component_id"] for r in rows} == expected
    assert expected[2] == 1 and expected[8] == expected[7] == 6


@pytest.mark.parametrize("cell_rows", [4, 100_000])
def test_split_cells_lose_no_link(spark, cell_rows):
    rng = np.random.default_rng(5)
    seeds = rng.integers(0, 2**63, 40, dtype=np.int64)
    prints = {int(s) ^ (1 << int(a)) ^ (1 << int(b)) for s in seeds for a, b in rng.integers(0, 60, (6, 2))} | {0, 1, -1}
    links = near_links(spark.createDataFrame([(p,) for p in prints], "fingerprint long"), 4, cell_rows)
    roots = {r["node"]: r["root"] for r in connected_components(links).collect()}
    expected = reference.components({p: p for p in prints}, 4)
    assert {p: roots.get(p, p) for p in prints} == expected


def test_tiles_link_large_groups_without_all_pairs():
    base = np.int64(0x5A5A5A5A5A5A5A)
    group = np.array([base ^ (1 << a) ^ (1 << b) for a in range(60) for b in range(a)])
    node, root = tile_links(np.unique(group), 4)
    assert len(node) == len(np.unique(group)) - 1 and len(set(root.tolist())) == 1


def test_one_row_of_each_component_stays(spark, odd_docs):
    repeated = odd_docs.unionByName(odd_docs.where("doc_id < 5")).unionByName(
        spark.createDataFrame([(None, "lonely text without an id", None, None, None)], odd_docs.schema)
    )
    kept = drop_near_duplicates(repeated)
    assert kept.columns == odd_docs.columns
    expected = {r["component_id"] for r in near_duplicates(odd_docs).collect()} | {None}
    ids = [r["doc_id"] for r in kept.collect()]
    assert len(ids) == len(expected) and set(ids) == expected


def test_components_of_a_long_chain(spark):
    links = spark.range(1, 300).select(F.col("id").alias("node"), (F.col("id") - 1).alias("root"))
    assert {r["root"] for r in connected_components(links).collect()} == {0}


def test_repeated_passages_match_a_dictionary_of_windows(odd_docs, odd_texts):
    expected = reference.without_repeats(odd_texts)
    rows = remove_repeated_passages(odd_docs).collect()
    got = {r["doc_id"]: (r["n_words"], sum(e - b for b, e in r["removed"]), hashlib.sha256(r["kept_text"].encode()).hexdigest()) for r in rows}
    assert got == expected
    assert expected[2][1] == 120 and expected[5][1] == 45


def test_unique_windows_around_a_common_run_are_no_repeats(spark):
    """Over 300,000 different windows hold the same 8 words, whose hash is the least in each."""
    rng = random.Random(4)
    words = [f"w{rng.getrandbits(40)}" for _ in range(200_000)]
    least = int(np.argmin(rolling(Words([" ".join(words).encode()]).hashes, 8)))
    common = " ".join(words[least : least + 8])
    fill = lambda: " ".join(f"x{rng.getrandbits(60)}" for _ in range(12))
    docs = spark.createDataFrame([(i, " ".join(f"{fill()} {common}" for _ in range(100))) for i in range(250)], "doc_id long, text string")
    assert remove_repeated_passages(docs.repartition(8)).where(F.size("removed") > 0).count() == 0


def test_empty_tables(spark, odd_docs):
    empty = odd_docs.where("false")
    assert near_duplicates(empty).count() == 0
    assert remove_repeated_passages(empty).count() == 0
    assert drop_near_duplicates(empty).count() == 0
