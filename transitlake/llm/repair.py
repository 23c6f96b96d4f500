"""Faults in the turns of conversations, and the cheapest edits that restore their structure.

A sound conversation is empty, or an optional system turn followed by pairs of
a user's and an assistant's turn. Finding the edits is a shortest path through
the states of that pattern. Each kind of row (its role and its fault) is a
min-plus matrix over the states; equal neighbours are collapsed into a run,
which one power of its matrix crosses, put together from cached squares.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from itertools import groupby

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from transitlake.llm.storage import settled

BLANK, DUPLICATE, TRUNCATED = "blank", "duplicate", "truncated"

DELETE, INSERT, KEEP, REROLE = "D", "I", "K", "R"
COST = {KEEP: 0, REROLE: 1, DELETE: 2, INSERT: 5}
#: What an undeleted truncated row costs on top of its edit.
TRUNCATED_COST = 5

# States of the pattern: nothing yet, after the system's, a user's, an assistant's turn.
STATES = range(4)
NEXT = {("s", 0): 1, ("u", 0): 2, ("u", 1): 2, ("u", 3): 2, ("a", 2): 3}
ROLES = {"u": "user", "a": "assistant"}
FAR = 1 << 60
#: Cost of the inserts that complete a conversation from each state.
FINISH = (0, 2 * COST[INSERT], COST[INSERT], 0)

_SPACE = " \t\n\v\f\r"


def _expected(state: int) -> str:
    """The initial of the user or assistant turn that may follow."""
    return "a" if state == 2 else "u"


def _moves(kind: str, state: int) -> dict[str, tuple[int, int, bool]]:
    """Edits open to a row of this kind: cost, next state and whether the row is used up.

    ``kind`` is the role's initial and the fault's, ``-`` where it has none that matters.
    """
    role, fault = kind
    onward = NEXT[_expected(state), state]
    moves = {DELETE: (COST[DELETE], state, True), INSERT: (COST[INSERT], onward, False)}
    if fault != "d":
        more = TRUNCATED_COST if fault == "t" else 0
        moves[REROLE] = (COST[REROLE] + more, onward, True)
        if (role, state) in NEXT:
            moves[KEEP] = (COST[KEEP] + more, NEXT[role, state], True)
    return moves


Matrix = tuple[tuple[int, ...], ...]


def _times(a: Matrix, b: Matrix) -> Matrix:
    return tuple(tuple(min(a[i][k] + b[k][j] for k in STATES) for j in STATES) for i in STATES)


def _before(matrix: Matrix, after: tuple[int, ...]) -> tuple[int, ...]:
    """Costs to the end from before some rows, given those from after them."""
    return tuple(min(matrix[i][j] + after[j] for j in STATES) for i in STATES)


@lru_cache(maxsize=None)
def _power(kind: str, level: int) -> Matrix:
    """Costs between states over 2 ** level rows of one kind; there are a dozen kinds."""
    if level:
        half = _power(kind, level - 1)
        return _times(half, half)
    costs = [[FAR] * len(STATES) for _ in STATES]
    for start in STATES:
        state, spent = start, 0
        for _ in STATES:  # more inserts than states lead nowhere new
            for cost, onward, used in _moves(kind, state).values():
                if used:
                    costs[start][onward] = min(costs[start][onward], spent + cost)
            cost, state, _used = _moves(kind, state)[INSERT]
            spent += cost
    return tuple(map(tuple, costs))


def _levels(count: int) -> list[int]:
    return [n for n in range(count.bit_length()) if count >> n & 1]


def _unroll(kind: str, level: int, state: int, after: tuple[int, ...]) -> Iterator[tuple[str, str, int]]:
    """Edit, new role's initial and next state for 2 ** level rows of one kind."""
    if level:
        for costs in (_before(_power(kind, level - 1), after), after):
            for edit in _unroll(kind, level - 1, state, costs):
                yield edit
                state = edit[2]
        return
    here, used = _before(_power(kind, 0), after), False
    while not used:
        # Each letter has one outcome, so the first that stays cheapest gives the least audit.
        for letter, (cost, onward, used) in sorted(_moves(kind, state).items()):
            if cost + (after if used else here)[onward] == here[state]:
                break
        yield letter, _expected(state) if letter in (INSERT, REROLE) else "", onward
        state = onward


def cheapest_edits(runs: list[tuple[str, int]]) -> tuple[int, Iterator[tuple[str, str]]]:
    """The least cost of restoring a conversation, and its edits as letter and new role's initial.

    ``runs`` are kinds of rows with their numbers of neighbours. Of equally
    cheap edits, those whose letters come first in ASCII order are taken.
    """
    blocks = [(kind, level) for kind, count in runs for level in _levels(count)]
    after = [FINISH]
    for kind, level in reversed(blocks):
        after.append(_before(_power(kind, level), after[-1]))

    def edits() -> Iterator[tuple[str, str]]:
        state = 0
        for n, (kind, level) in enumerate(blocks):
            for letter, role, state in _unroll(kind, level, state, after[len(blocks) - 1 - n]):
                yield letter, role
        while FINISH[state]:
            yield INSERT, _expected(state)
            state = NEXT[_expected(state), state]

    return after[-1][0], edits()


def find_faults(conversations: DataFrame) -> DataFrame:
    """Every row of the conversations with its ``place`` in them and its first ``fault``, null if it has none.

    Rows need ``conv_id``, ``turn``, ``role`` and ``text``; they follow each other by
    ``turn``, nulls first, then by role and text. A null role or text counts as
    empty, and rows without a ``conv_id`` are left out. Faults are: no word
    (blank), the role and text of an earlier row (duplicate), and an end without
    a full stop, question or exclamation mark (truncated). ``illegal`` marks rows
    whose role must not follow the row before.
    """
    role, text = (F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("role", "text"))
    rows = conversations.where("conv_id is not null").select("conv_id", "turn", role, text)
    order = Window.partitionBy("conv_id").orderBy(F.col("turn").asc_nulls_first(), "role", "text")
    digest = F.sha2(F.concat(F.char_length("role").cast("string"), F.lit(":"), "role", "text"), 256)
    initials = F.concat(F.substring(F.lag("role").over(order), 1, 1), F.substring("role", 1, 1))
    placed = rows.select("*", F.row_number().over(order).cast("long").alias("place"), digest.alias("digest"),
                         F.coalesce(~initials.isin("su", "ua", "au"), F.lit(False)).alias("illegal"))
    repeat = F.row_number().over(Window.partitionBy("conv_id", "digest").orderBy("place")) > 1
    end = F.substring(F.rtrim("text", F.lit(_SPACE)), -1, 1)
    fault = F.when(end == "", BLANK).when(repeat, DUPLICATE).when(~end.isin(".", "!", "?"), TRUNCATED)
    return settled(placed.withColumn("fault", fault).drop("digest"), "faults")


def plan_edits(rows: DataFrame) -> DataFrame:
    """The cheapest edits of each conversation of ``find_faults``, one row each in order.

    Columns: ``conv_id``, ``step``, ``place`` of the edited row (null for an
    insert), ``edit`` and the new ``role``. Step 0 has instead the ``cost`` and
    the ``audit``, the letters of all edits. A task keeps a conversation's runs of
    equal rows and its audit, never its texts.
    """
    initial = F.substring("role", 1, 1)
    kind = F.concat(F.when(initial.isin("s", "u", "a"), initial).otherwise("-"), F.when(
        F.col("fault").isin(BLANK, DUPLICATE), "d").when(F.col("fault") == TRUNCATED, "t").otherwise("-"))
    kinds = rows.select("conv_id", "place", kind.alias("kind")).repartition("conv_id").sortWithinPartitions(
        "conv_id", "place").select("conv_id", "kind")
    schema = pa.schema([("conv_id", pa.int64()), ("step", pa.int64()), ("place", pa.int64()), ("edit", pa.string()),
                        ("role", pa.string()), ("cost", pa.int64()), ("audit", pa.string())])

    def edited(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple]:
        pairs = (p for b in batches for p in zip(b["conv_id"].to_pylist(), b["kind"].to_pylist()))
        for conv, found in groupby(pairs, lambda p: p[0]):
            runs = [(kind, sum(1 for _ in run)) for kind, run in groupby(found, lambda p: p[1])]
            cost, edits = cheapest_edits(runs)
            audit, place = bytearray(), 0
            for step, (letter, role) in enumerate(edits, 1):
                audit += letter.encode()
                place += letter != INSERT
                yield conv, step, None if letter == INSERT else place, letter, ROLES.get(role), None, None
            yield conv, 0, None, None, None, cost, audit.decode()

    def plan(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found: list[tuple] = []
        for row in edited(batches):
            found.append(row)
            if len(found) == 10_000:
                yield pa.record_batch(list(map(list, zip(*found))), schema=schema)
                found = []
        if found:
            yield pa.record_batch(list(map(list, zip(*found))), schema=schema)

    return settled(kinds.mapInArrow(plan, "conv_id long, step long, place long, edit string, role string, "
                                          "cost long, audit string"), "edits")


def repaired_turns(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """The turns of the restored conversations: ``conv_id``, ``step`` (their order), ``role`` and ``text``."""
    left = edits.where((F.col("step") > 0) & (F.col("edit") != DELETE)).select(
        "conv_id", "step", "place", F.col("role").alias("new_role"))
    return left.join(rows.select("conv_id", "place", "role", "text"), ["conv_id", "place"], "left").select(
        "conv_id", "step", F.coalesce("new_role", "role").alias("role"), F.coalesce("text", F.lit("")).alias("text"))


def conversation_report(rows: DataFrame, edits: DataFrame) -> DataFrame:
    """Per conversation: missing turn numbers, faults by kind, illegal successions, cost and audit of its repair."""
    turn = F.lag("turn").over(Window.partitionBy("conv_id").orderBy("place"))
    counted = rows.withColumn("fresh", F.col("turn").isNotNull() & ~F.col("turn").eqNullSafe(turn)).groupBy("conv_id").agg(
        F.coalesce(F.max("turn") - F.min("turn") + 1 - F.count_if("fresh"), F.lit(0)).cast("long").alias("gaps"),
        *[F.count_if(F.col("fault").eqNullSafe(f)).alias(f) for f in (BLANK, DUPLICATE, TRUNCATED)],
        F.count_if("illegal").alias("illegal"))
    return counted.join(edits.where("step = 0").select("conv_id", "cost", "audit"), "conv_id")
