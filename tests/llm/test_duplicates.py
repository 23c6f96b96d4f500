"""Near-duplicates, repeated lines and components against brute-force versions."""

import random
from collections import defaultdict

import numpy as np
import xxhash
from pyspark.sql import functions as F

import corpus_pipeline
from transitlake.llm.components import connected_components
from transitlake.llm.lines import HASHES, LineRuns, drop_repeated_lines
from transitlake.llm.simhash import ShardTrees, near_duplicate_groups, near_fingerprints, text_fingerprint
from transitlake.llm.vectors import near_vectors

SCHEMA = "doc_id long, text string, fingerprint string, cleaned string, line int"


def components(nodes, links):
    root = {n: n for n in nodes}

    def find(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        a, b = sorted((find(a), find(b)))
        root[b] = a
    return {n: find(n) for n in nodes}


def test_components_of_chains_stars_and_rings(spark):
    rng = random.Random(2)
    links = [(i, i + 1) for i in range(100, 160)] + [(500, i) for i in range(501, 560)] + [(7, 7), (8, 9), (9, 8)]
    links += [(rng.randint(1000, 1200), rng.randint(1000, 1200)) for _ in range(120)]
    frame = spark.createDataFrame(links + [(None, 3)], "x long, y long")
    nodes = {n for a, b in links if a != b for n in (a, b)}
    assert {r["node"]: r["root"] for r in connected_components(frame).collect()} == components(
        nodes, [link for link in links if link[0] != link[1]])
    assert connected_components(frame.where("false")).collect() == []


def test_fingerprint_of_words():
    words = "One two  THREE four\nfive".lower().split()
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i:i + 3]), 42) for i in range(3)]
    want = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > 3)
    assert text_fingerprint(b"One two  THREE four\nfive") == want
    assert text_fingerprint(b"a b") == xxhash.xxh64_intdigest("a b", 42)
    assert text_fingerprint(None) == text_fingerprint(b" \n") == 0


def test_trees_find_every_near_pair():
    rng = np.random.default_rng(3)
    base = rng.integers(0, 2**63, 20, dtype=np.uint64)
    prints = np.unique(np.concatenate([base] + [base ^ (np.uint64(1) << np.uint64(rng.integers(64))) for _ in range(30)]))
    shards = np.sort(rng.integers(0, 3, len(prints)))
    found = {(int(a), int(b)) for x, y in ShardTrees(shards, prints).within(3) for a, b in zip(x, y)}
    apart = np.bitwise_count(prints[:, None] ^ prints)
    want = {(i, j) for i in range(len(prints)) for j in range(len(prints))
            if i != j and shards[i] == shards[j] and apart[i, j] <= 3}
    assert found == want and want


def test_near_fingerprints_connect_as_all_pairs_do(spark):
    rng = random.Random(4)
    prints = {rng.getrandbits(64) for _ in range(60)} | {0, 2**64 - 1}
    for p in list(prints):
        for _ in range(5):
            for _ in range(rng.randint(1, 4)):
                p ^= 1 << rng.randrange(64)
            prints.add(p)
    signed = {p: p - 2**64 if p >= 2**63 else p for p in prints}
    near = [(signed[a], signed[b]) for a in prints for b in prints if a < b and (a ^ b).bit_count() <= 3]
    frame = spark.createDataFrame([(s,) for s in signed.values()], "p long")
    for crowd in (100_000, 3):  # with 3, most shards that hold near fingerprints are split
        links = near_fingerprints(frame, 3, crowd).collect()
        assert components(signed.values(), [(r["a"], r["b"]) for r in links]) == components(signed.values(), near)


def test_groups_of_odd_documents(spark):
    long = " ".join(f"w{i}" for i in range(20000))
    rows = [(5, None), (3, ""), (9, " "), (4, "a b c d"), (2, "A B  C d"), (8, long), (7, long + " w1"), (6, "other text"),
            (6, "other text"), (None, "a b c d")]
    frame = spark.createDataFrame([(i, t, "x", "y", 1) for i, t in rows], SCHEMA)
    got = sorted((r["doc_id"] or 0, r["component_id"]) for r in near_duplicate_groups(frame).collect())
    assert got == [(0, 2), (2, 2), (3, 3), (4, 2), (5, 3), (6, 6), (6, 6), (7, 7), (8, 7), (9, 3)]
    assert near_duplicate_groups(frame.where("false")).collect() == []


def test_repeated_lines_stay_in_the_last_document(spark):
    shared, rare, short = "This line is shared by many documents, word for word.", "r" * 45, "short"
    texts = {i: f"own line {i}\n{short}\n  {shared.upper() if i % 2 else shared}\t\nend" for i in range(1, 40, 3)}
    texts |= {50: f"{rare}\n{rare}\n{rare}\n{rare}\n{rare}", 51: None, 52: "", 53: "é" * 39, 54: "\n\n"}
    rows = [(i, t, "x", "kept", 1) for i, t in texts.items()] + [(None, shared, "x", "y", 1), (50, texts[50], "x", "y", 1)]
    got = drop_repeated_lines(spark.createDataFrame(rows, SCHEMA)).collect()
    assert len(got) == len(rows) and "line" in got[0].asDict()
    holders = defaultdict(set)
    for i, text in texts.items():
        for line in (text or "").split("\n"):
            holders[line.strip().lower()].add(i)
    for row in got:
        lines = (texts.get(row["doc_id"], shared) or "").split("\n")
        want = [x for x in lines if row["doc_id"] is None or len(x.strip()) < 40 or len(holders[x.strip().lower()]) < 5
                or max(holders[x.strip().lower()]) == row["doc_id"]]
        assert row["cleaned"].asDict() == {"text": "\n".join(want), "n_lines": len(lines), "n_dropped": len(lines) - len(want)}
    assert drop_repeated_lines(spark.createDataFrame([], SCHEMA)).collect() == []


def test_runs_are_merged_by_level(spark):
    runs = LineRuns(fan=2)
    for n in range(5):
        runs.add(spark.createDataFrame([(10 * n + d, bytes([d % 3])) for d in range(6)], "doc_id long, line binary"))
    assert [len(level) for level in runs.levels] == [1, 0, 1]
    assert {(bytes(r["line"]), r["documents"], r["last"]) for r in runs.frequent(10).collect()} == {
        (b"\0", 10, 43), (b"\1", 10, 44), (b"\2", 10, 45)}


def test_vectors_against_all_pairs(spark):
    rng = np.random.default_rng(5)
    centres = rng.standard_normal((900, 32))
    near = centres[:150] + rng.standard_normal((150, 32)) * 0.17
    vectors = np.concatenate([centres, near, centres[:40], 3 * centres[:5]]).astype(np.float32)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [None, [], [0.0] * 32, [None] + [1.0] * 31, [float("nan")] * 32, [float("inf")] * 32, [1.0, 2.0]]
    rows += [(5000 + i, v) for i, v in enumerate(odd)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>").withColumn("id", F.lit("clash"))
    got = {r["vec_id"]: (r["n_links"], r["component_id"]) for r in near_vectors(frame).collect()}
    unit = vectors.astype(float)
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    linked = unit @ unit.T >= 0.95
    np.fill_diagonal(linked, False)
    links = int(linked.sum())
    assert len(got) == len(rows) and all(got[5000 + i] == (0, 5000 + i) for i in range(len(odd)))
    found = sum(got[i][0] for i in range(len(vectors)))
    assert 0.9 * links <= found <= links and links > 200
    assert all(got[i][0] <= linked[i].sum() for i in range(len(vectors)))
    assert near_vectors(frame.where("false")).collect() == []


def test_one_row_of_each_group_stays(spark):
    rng = random.Random(13)
    a, b, c, d = (" ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(80)) for _ in range(4))
    rows = [(None, a), (7, b), (7, b), (None, b), (9, b), (None, c), (None, c), (7, d)]
    docs = spark.createDataFrame([(i, t, "aa", "s", len(t)) for i, t in rows],
                                 "doc_id long, text string, lang string, source string, n_chars long")
    kept = corpus_pipeline.remove_near_duplicates(spark, docs, "").collect()
    assert sorted(((r["doc_id"], r["text"]) for r in kept), key=str) == sorted([(None, a), (7, b), (None, c), (7, d)], key=str)


def test_each_line_is_in_one_run_and_later_batches_only_repeat_it(spark):
    runs = LineRuns(fan=2)
    for docs in ([(1, b"a"), (2, b"a"), (2, b"b")], [(3, b"a"), (3, b"c")], [(4, b"c"), (4, b"a"), (4, b"a")], [(5, b"d")]):
        runs.add(spark.createDataFrame(docs, HASHES))
    held = [bytes(r["line"]) for run in runs.runs() for r in run.collect()]
    assert sorted(held) == [b"a", b"b", b"c", b"d"] and len(runs.runs()) == 1
    assert {(bytes(r["line"]), r["documents"], r["last"]) for r in runs.frequent(2).collect()} == {(b"a", 4, 4), (b"c", 2, 4)}
