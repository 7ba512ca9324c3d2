"""Repairs the structure of conversations at the lowest cost.

A sound conversation is an optional system turn followed by pairs of user and
assistant turns, or nothing at all.  Every turn is kept, given another role or
deleted, and missing turns are inserted.  The cheapest edits come from dynamic
programming over four states, namely the role that the conversation has reached.
The cost from each state to the end is computed backwards but stored only at
every sqrt(n)-th turn.  The walk forward recomputes one block of costs at a time
and takes, among the edits that keep to the lowest cost, the first by letter.

One task works out a conversation from one byte per turn.  Texts are never
gathered: they stream past their edits in turn order, however many there are.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import isqrt

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from panelcast.llm.storage import stored
from panelcast.session import ship_package

DELETE, INSERT, REROLE = 2, 5, 1
#: Added to every truncated turn that stays.
TRUNCATED = 5
SPACES = " \t\n\x0b\f\r"
ROLES = {"u": "user", "a": "assistant"}
COUNTS = ("gaps", "blank", "duplicate", "truncated", "illegal", "cost")

# States: nothing yet, after the system turn, after a user turn, after an assistant turn.
_START, _SYSTEM, _USER, _ASSISTANT = range(4)
_FOLLOWS = (_USER, _USER, _ASSISTANT, _USER)
_KEPT = {"s": {_START: _SYSTEM}, "u": {_START: _USER, _SYSTEM: _USER, _ASSISTANT: _USER}, "a": {_USER: _ASSISTANT}}
_TO_END = (0, 2 * INSERT, INSERT, 0)
_INITIALS = "sua-"


def _code(initial: int, fault: int) -> str:
    return chr(65 + 4 * fault + initial)


#: Letter of a turn -> (initial of its role, whether it must go, what keeping it adds to the cost).
_MEANING = {_code(i, f): (_INITIALS[i], f in (1, 2), TRUNCATED * (f == 3)) for i in range(4) for f in range(4)}
_INITIAL_OF = str.maketrans({letter: meaning[0] for letter, meaning in _MEANING.items()})


@lru_cache(maxsize=1 << 14)
def _before(turn: str, after: tuple[int, ...]) -> tuple[tuple[int, ...], int]:
    """Costs to the end from each state before ``turn``, given those after it; less their minimum, and that minimum."""
    initial, must_go, extra = _MEANING[turn]
    cost = [DELETE + c for c in after]
    if not must_go:
        for state, to in enumerate(_FOLLOWS):
            cost[state] = min(cost[state], REROLE + extra + after[to])
        for state, to in _KEPT.get(initial, {}).items():
            cost[state] = min(cost[state], extra + after[to])
    for _ in range(2):
        cost = [min(c, INSERT + cost[to]) for c, to in zip(cost, _FOLLOWS)]
    least = min(cost)
    return tuple(c - least for c in cost), least


def _walk(turns: str, costs: list[tuple[tuple[int, ...], int]], after: tuple[int, ...], state: int) -> tuple[str, int]:
    """Edits of a block of turns from ``state`` on, and the state they lead to."""
    edits = []
    for i, turn in enumerate(turns):
        (here, least), later = costs[i], costs[i + 1][0] if i + 1 < len(costs) else after
        initial, must_go, extra = _MEANING[turn]
        while True:
            left, kept = here[state] + least, _KEPT.get(initial, {}).get(state)
            if left == DELETE + later[state]:
                edits.append("D")
            elif here[state] == INSERT + here[_FOLLOWS[state]]:
                edits.append("I")
                state = _FOLLOWS[state]
                continue
            elif not must_go and kept is not None and left == extra + later[kept]:
                edits.append("K")
                state = kept
            else:
                edits.append("R")
                state = _FOLLOWS[state]
            break
    return "".join(edits), state


def cheapest_edits(turns: str) -> tuple[int, str]:
    """(cost, edits) for a conversation given as one letter per turn.

    The edits are D, I, K and R for delete, insert, keep and rerole; of equally
    cheap ones the first in ASCII order.
    """
    n = len(turns)
    block = max(1, isqrt(n))
    ends = [min(n, i + block) for i in range(0, n, block)]
    stored_costs, costs, total = [], _TO_END, 0
    for end in reversed(ends):
        stored_costs.append(costs)
        for turn in reversed(turns[(end - 1) // block * block : end]):
            costs, least = _before(turn, costs)
            total += least
    edits, state = [], _START
    total += costs[_START]
    for end in ends:
        piece, after = turns[(end - 1) // block * block : end], stored_costs.pop()
        costs, vector = [], after
        for turn in reversed(piece):
            costs.append(_before(turn, vector))
            vector = costs[-1][0]
        part, state = _walk(piece, costs[::-1], after, state)
        edits.append(part)
    edits.append("I" * (_TO_END[state] // INSERT))
    return total, "".join(edits)


_short_edits = lru_cache(maxsize=1 << 14)(cheapest_edits)


def _turn_letters(turns: DataFrame) -> DataFrame:
    """(id, turn, hash, nth, letter): a narrow row per turn that tells its role and its first fault."""
    trimmed = F.rtrim("text", F.lit(SPACES))
    ending = F.when(trimmed == "", 1).when(F.right(trimmed, F.lit(1)).isin(".", "!", "?"), 0).otherwise(3)
    initial = F.coalesce(*[F.when(F.left("role", F.lit(1)) == x, i) for i, x in enumerate("sua")], F.lit(3))
    same = Window.partitionBy("id", "hash").orderBy(F.asc_nulls_first("turn"))
    narrow = turns.select("id", "turn", "hash", initial.alias("initial"), ending.alias("ending")).withColumn("nth", F.row_number().over(same))
    fault = F.when((F.col("ending") != 1) & (F.col("nth") > 1), 2).otherwise(F.col("ending"))
    return narrow.select("id", "turn", "hash", "nth", F.char(65 + 4 * fault + F.col("initial")).alias("letter"))


def _plans(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """A row per conversation from its turns in order."""
    names = ["id", *COUNTS, "audit"]
    letters, numbers, current, done = [], [None, None, 0], None, []

    def finish() -> None:
        turns = "".join(letters)
        initials = turns.translate(_INITIAL_OF)
        cost, audit = (_short_edits if len(turns) < 64 else cheapest_edits)(turns)
        low, high, distinct = numbers
        faults = [sum(turns.count(_code(i, f)) for i in range(4)) for f in (1, 2, 3)]
        legal = sum(initials.count(pair) for pair in ("su", "ua", "au"))
        gaps = 0 if low is None else high - low + 1 - distinct
        done.append((current, gaps, *faults, len(turns) - 1 - legal, cost, audit))

    def rows(kind: pa.DataType) -> pa.RecordBatch:
        columns = list(zip(*done)) or [[]] * len(names)
        done.clear()
        types = [kind, *[pa.int64()] * len(COUNTS), pa.string()]
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types)], names)

    kind = None
    for batch in batches:
        kind = batch.schema.field("id").type
        for key, turns in groupby(zip(*(batch.column(c).to_pylist() for c in ("id", "turn", "letter"))), key=lambda row: row[0]):
            if letters and key != current:
                finish()
                letters, numbers = [], [None, None, 0]
            current, turns = key, list(turns)
            letters.append("".join(t[2] for t in turns))
            for number, _ in groupby(t[1] for t in turns):
                if number is not None and number != numbers[1]:
                    numbers = [number if numbers[0] is None else numbers[0], number, numbers[2] + 1]
        yield rows(kind)
    if letters:
        finish()
        yield rows(kind)


def _prepared(turns: DataFrame, id_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")) for c in (role_col, text_col))
    rows = turns.select(F.col(id_col).alias("id"), F.col(turn_col).cast("long").alias("turn"), role.alias("role"), text.alias("text"))
    return rows.withColumn("hash", F.xxhash64("role", "text"))


def plan_repairs(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """(id, gaps, blank, duplicate, truncated, illegal, cost, audit) per conversation.

    ``blank``, ``duplicate`` (same role and text earlier) and ``truncated`` (no
    sentence end) count turns by their first fault, ``illegal`` neighbours whose
    roles cannot follow each other, ``gaps`` missing turn numbers.  ``audit``
    has one letter per edit in order: K keep, R rerole, D delete, I insert.
    Null roles and texts count as empty, null turn numbers come first, turns
    with one number are ordered by a hash of role and text, and a null id is a
    conversation of its own.  An empty table gives an empty one.
    """
    ship_package(turns.sparkSession)
    letters = _turn_letters(_prepared(turns, id_col, turn_col, role_col, text_col))
    order = ["id", F.asc_nulls_first("turn"), "hash", "nth"]
    schema = StructType([letters.schema["id"], *[StructField(c, LongType()) for c in COUNTS], StructField("audit", StringType())])
    return letters.repartition("id").sortWithinPartitions(*order).mapInArrow(_plans, schema).withColumnRenamed("id", id_col)


def _replay(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Apply edits to turns in order; each conversation opens with a row that holds its edits."""
    key, edits, at, place, state = None, "", 0, 0, _START
    out, schema = [], None

    def insert_until(stop: int) -> None:
        nonlocal at, place, state
        while at < stop and edits[at] == "I":
            state = _FOLLOWS[state]
            out.append((key, place, "I", ROLES["sua"[state - 1]], ""))
            at, place = at + 1, place + 1

    def rows() -> pa.RecordBatch:
        columns = list(zip(*out)) or [[]] * 5
        out.clear()
        return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, schema)], ["id", "place", "edit", "role", "text"])

    for batch in batches:
        schema = [batch.schema.field("id").type, pa.int64(), pa.string(), pa.string(), pa.string()]
        for conversation, is_turn, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "is_turn", "role", "text"))):
            if not is_turn:
                insert_until(len(edits))
                key, edits, at, place, state = conversation, role, 0, 0, _START
                continue
            insert_until(len(edits))
            edit, at = edits[at], at + 1
            if edit == "D":
                continue
            if edit == "K":
                state = _KEPT[role[0]][state]
            else:
                state = _FOLLOWS[state]
                role = ROLES["sua"[state - 1]]
            out.append((key, place, edit, role, text))
            place += 1
        yield rows()
    insert_until(len(edits))
    if out:
        yield rows()


def repaired_turns(
    turns: DataFrame, plans: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> DataFrame:
    """(id, place, edit, role, text): the turns that ``plans`` leaves, changes or inserts.

    ``plans`` comes from ``plan_repairs`` over the same turns.  A conversation's
    rows stand together in one partition, in order, ``place`` counting from 0.
    """
    ship_package(turns.sparkSession)
    rows = _prepared(turns, id_col, turn_col, role_col, text_col).withColumn("is_turn", F.lit(True))
    heads = plans.select(
        F.col(id_col).alias("id"), F.lit(None).cast("long").alias("turn"), F.col("audit").alias("role"), F.lit("").alias("text"),
        F.lit(None).cast("long").alias("hash"), F.lit(False).alias("is_turn"),
    )
    together = heads.unionByName(rows).repartition("id").sortWithinPartitions("id", "is_turn", F.asc_nulls_first("turn"), "hash")
    schema = StructType([
        together.schema["id"], StructField("place", LongType()), *[StructField(c, StringType()) for c in ("edit", "role", "text")],
    ])
    return together.mapInArrow(_replay, schema).withColumnRenamed("id", id_col)


def conversation_digests(repaired: DataFrame, id_col: str = "conv_id") -> DataFrame:
    """(id, sha256) of each conversation's ``role:text`` lines, for the rows as ``repaired_turns`` gives them."""

    def digest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state, kind, done = None, None, None, []
        for batch in batches:
            kind = batch.schema.field("id").type
            for key, role, text in zip(*(batch.column(c).to_pylist() for c in ("id", "role", "text"))):
                line = f"{role}:{text}".encode()
                if state is None or key != current:
                    if state:
                        done.append((current, state.hexdigest()))
                    current, state = key, hashlib.sha256(line)
                else:
                    state.update(b"\n" + line)
            keys, values = zip(*done) if done else ((), ())
            done = []
            yield pa.RecordBatch.from_arrays([pa.array(keys, kind), pa.array(values, pa.string())], ["id", "sha256"])
        if state:
            yield pa.RecordBatch.from_arrays([pa.array([current], kind), pa.array([state.hexdigest()])], ["id", "sha256"])

    rows = repaired.select(F.col(id_col).alias("id"), "role", "text")
    return rows.mapInArrow(digest, StructType([rows.schema["id"], StructField("sha256", StringType())])).withColumnRenamed("id", id_col)


def repair_conversations(
    turns: DataFrame, id_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text",
) -> tuple[DataFrame, DataFrame]:
    """The plan of each conversation, written once, and its repaired turns; see the two functions above."""
    columns = (id_col, turn_col, role_col, text_col)
    plans = stored(plan_repairs(turns, *columns), "repair-plans")
    return plans, repaired_turns(turns, plans, *columns)
