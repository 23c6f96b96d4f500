"""Trees of shared conversation beginnings and repairs of conversation structure, on hand-made turns."""

from __future__ import annotations

import itertools
import random

import pytest
from pyspark.sql import functions as F

from transitlake.llm import prefixes, repair
from transitlake.llm.digests import joined_digests

TURNS = "conv_id long, turn long, role string, text string"

# Invented chat turns.
TALKS = [(1, 0, "user", "a b"), (1, 1, "assistant", "c"), (2, 0, "user", "a b"), (2, 1, "assistant", "d e"),
         (3, 0, "user", "a b"), (3, 1, "assistant", "c"), (4, None, None, None), (5, 0, "user", "a b")]


def test_nodes_of_a_small_tree(spark):
    nodes = prefixes.prefix_tree(spark.createDataFrame(TALKS, TURNS)).drop("ends_sha256")
    assert {tuple(r) for r in nodes.collect()} == {
        (1, 0, None, 5, 2, 3, 7), (1, 1, 1, 4, 2, 2, 7), (1, 2, 1, 2, 0, 1, 1), (2, 2, 1, 1, 0, 1, 0),
        (4, 1, 1, 1, 0, 1, 0)}


def test_equal_fingerprints_of_different_turns_are_told_apart(spark):
    frame = spark.createDataFrame(TALKS, TURNS)
    known = {tuple(r) for r in prefixes.prefix_tree(frame).collect()}
    assert {tuple(r) for r in prefixes.prefix_tree(frame, primes=(2, 2**127 - 1)).collect()} == known
    with pytest.raises(ValueError):
        prefixes.prefix_tree(frame, primes=(2,))


def test_borrowed_beginnings_join_the_tree(spark):
    frame = spark.createDataFrame([(0, n, "user", t) for n, t in enumerate("xyz")] + [
        (1, 0, "user", "q"), (1, 1, "user", "y"), (2, 0, "user", "x"), (9, 0, "user", "x")], TURNS)
    conv = F.col("conv_id")
    nodes = prefixes.prefix_tree(frame, base=F.when(conv < 9, 0).otherwise(7), head=F.lit(1))
    # 1 becomes x, y; 2 becomes x; 9 has no base and loses its only turn.
    assert {(r["conv_id"], r["depth"], r["n_convs"]) for r in nodes.collect()} == {(0, 0, 4), (0, 1, 3), (0, 2, 2), (0, 3, 1)}


def test_tables_without_turns_and_with_further_columns(spark):
    empty = spark.createDataFrame([], TURNS + ", print string, depth int, words int, place string")
    assert prefixes.prefix_tree(empty).count() == 0
    rows = repair.find_faults(empty)
    assert repair.conversation_report(rows, repair.plan_edits(rows)).count() == 0
    full = spark.createDataFrame(TALKS, TURNS).withColumns({"depth": F.lit("x"), "words": F.lit("y"), "place": F.lit("z")})
    assert prefixes.prefix_tree(full).count() == 5
    assert repair.find_faults(full).count() == len(TALKS)


def _brute(kinds: list[str]) -> tuple[int, str]:
    """Least cost and audit by trying every edit of every row, with up to two inserts anywhere."""
    best = {(0, ""): (0, "")}
    for n in range(len(kinds) + 1):
        for state in ("", "s", "u", "a") * 3:
            if (n, state) in best:
                cost, audit = best[n, state]
                onward = "a" if state == "u" else "u"
                steps = [((n, onward), 5, "I")]
                if n < len(kinds):
                    role, fault = kinds[n]
                    more = 5 * (fault == "t")
                    steps.append(((n + 1, state), 2, "D"))
                    if fault != "d":
                        steps.append(((n + 1, onward), 1 + more, "R"))
                        if role == onward or (role == "s" and state == ""):
                            steps.append(((n + 1, role), more, "K"))
                for key, more, letter in steps:
                    best[key] = min(best.get(key, (1 << 30, "")), (cost + more, audit + letter))
    return min(best[k] for k in ((len(kinds), ""), (len(kinds), "a")) if k in best)


def _found(kinds: list[str]) -> tuple[int, str]:
    cost, edits = repair.cheapest_edits([(k, len(list(g))) for k, g in itertools.groupby(kinds)])
    return cost, "".join(letter for letter, _ in edits)


def test_edits_are_the_cheapest_and_first_in_order():
    draw = random.Random(7)
    kinds = [a + b for a in "sua-" for b in "-td"]
    for _ in range(3000):
        rows = [k for _ in range(draw.randrange(5)) for k in [draw.choice(kinds)] * draw.randrange(1, 6)]
        assert _found(rows) == _brute(rows), rows


def test_a_run_of_a_hundred_thousand_equal_rows():
    cost, audit = _found(["u-"] * 100_000)
    assert cost == 50_000 and len(audit) == 100_000 and audit.count("R") == 50_000


def test_repaired_turns(spark):
    # Invented chat turns: a repeated question, an answer that breaks off and a blank turn.
    frame = spark.createDataFrame([
        (1, 0, "user", "Why?"), (1, 0, "user", "Why?"), (1, 1, "user", "So."), (1, 2, "user", " "),
        (2, 5, "system", "Be kind."), (2, 7, "user", "Well"), (3, None, None, None)], TURNS)
    rows = repair.find_faults(frame)
    edits = repair.plan_edits(rows)
    report = {r["conv_id"]: tuple(r)[1:] for r in repair.conversation_report(rows, edits).collect()}
    assert report == {1: (0, 1, 1, 0, 3, 5, "KDRD"), 2: (1, 0, 0, 1, 0, 4, "DD"), 3: (0, 1, 0, 0, 0, 2, "D")}
    turns = repair.repaired_turns(rows, edits).orderBy("conv_id", "step").collect()
    assert [(r["conv_id"], r["role"], r["text"]) for r in turns] == [(1, "user", "Why?"), (1, "assistant", "So.")]


def test_digests_of_joined_texts(spark):
    frame = spark.createDataFrame([(1, 2, "b"), (1, 1, "a"), (1, 3, None), (2, 1, "é")], "k long, n long, t string")
    got = {r["k"]: r["sha256"] for r in joined_digests(frame, ["k"], ["n"], "t", "\n").collect()}
    import hashlib
    assert got == {1: hashlib.sha256(b"a\nb\n").hexdigest(), 2: hashlib.sha256("é".encode()).hexdigest()}
