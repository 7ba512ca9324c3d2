"""Documents built for the tests; all texts are made up."""

from __future__ import annotations

import random

import pytest

LETTERS = ["ka", "lo", "mi", "ren", "tu", "vas", "po", "shi", "del", "on"]


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices(LETTERS, k=rng.randint(1, 4))) for _ in range(n))


@pytest.fixture(scope="session")
def odd_texts() -> list[tuple[int | None, str | None]]:
    """Ordinary texts, exact and near copies, shared passages, nulls, empty and very long texts."""
    base, passage = prose(1, 120), prose(2, 45)
    near = base.split()
    near[60] = "changed"
    rows = [(i, prose(100 + i, 30 + 7 * i)) for i in range(10, 20)]
    rows += [(1, base), (2, base), (3, " ".join(near)), (4, f"{prose(3, 25)}\n{passage} {prose(4, 10)}"), (5, f"{passage}\t{prose(5, 30)}")]
    rows += [(6, None), (7, ""), (8, " \n\t"), (9, "One Two three"), (21, "same words here " * 40), (22, prose(9, 30_000)), (23, "x" * 200_000)]
    return rows + [(24, f"Ünïcode É {base[:50]}\x0b\x0cend joined")]


@pytest.fixture(scope="session")
def odd_docs(spark, odd_texts):
    """The texts with columns whose names the operators also use."""
    rows = [(i, t, "en" if i % 2 else None, f"src{i % 3}" if i % 5 else None, 1) for i, t in odd_texts]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, id int").repartition(3)
