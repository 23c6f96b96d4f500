"""SimHash near-duplicates found with Burkhard-Keller trees.

Fingerprints within ``radius`` bits agree on whole blocks of bits. Each distinct
fingerprint is sent to one shard per choice of such blocks, and every shard
keeps its fingerprints in a tree whose children are keyed by their distance to
the parent. A search follows only edges within the radius of the distance to
the current node. Shards travel by shuffle: together they hold the whole
corpus, which has no size bound for a broadcast.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.storage import by_slices, release, settled

#: Shingle hashes that are counted at once; long texts are summed in parts.
HASHES = 8192
#: Searches that walk the trees together.
SEARCHES = 16384
#: Fingerprints in a shard from which it is split.
CROWD = 100_000


def text_fingerprint(text: bytes | None, shingle: int = 3) -> int:
    """The 64 majority bits over the XXH64 (seed 42) of a text's word shingles.

    A-Z are lower-cased and words end at ASCII white space. Repeated shingles
    count each time; a text with fewer words is one shingle, and one without
    words (or a null) has fingerprint zero.
    """
    words = (text or b"").lower().split()
    if not words:
        return 0
    joined, ends, at = b" ".join(words), [], -1
    for word in words:
        at += len(word) + 1
        ends.append(at)
    begins = [0, *(e + 1 for e in ends[:-1])]
    spans = zip(begins, ends[shingle - 1:] or ends[-1:])
    hashes = [xxhash.xxh64_intdigest(joined[a:b], 42) for a, b in spans]
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), HASHES):
        part = np.array(hashes[i:i + HASHES], ">u8").view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(2 * ones > len(hashes)).tobytes(), "big")


def fingerprint(text: Column, shingle: int = 3) -> Column:
    """``text_fingerprint`` of a text column, as a signed 64-bit integer."""
    def run(texts: pa.Array) -> pa.Array:
        release()
        return sliced(texts)

    sliced = by_slices(lambda texts: pa.array(np.array(
        [text_fingerprint(t, shingle) for t in texts.to_pylist()], np.uint64).view(np.int64)))
    return F.arrow_udf(run, "long")(text.cast("binary"))


class ShardTrees:
    """One tree per shard over distinct fingerprints; ``shards`` are sorted."""

    def __init__(self, shards: np.ndarray, prints: np.ndarray):
        self.prints = prints
        _, first, inverse = np.unique(shards, return_index=True, return_inverse=True)
        self.root = first[inverse]
        at, items = self.root.copy(), np.flatnonzero(self.root != np.arange(len(prints)))
        slots, nodes = [], []
        while len(items):
            slot = at[items] * 65 + np.bitwise_count(prints[items] ^ prints[at[items]])
            taken, first, inverse = np.unique(slot, return_index=True, return_inverse=True)
            slots.append(taken)
            nodes.append(items[first])
            at[items] = items[first][inverse]
            items = items[at[items] != items]
        order = np.argsort(np.concatenate([*slots, np.empty(0, np.int64)]))
        self.slots = np.concatenate([*slots, np.empty(0, np.int64)])[order]
        self.nodes = np.concatenate([*nodes, np.empty(0, np.int64)])[order].astype(np.int64)

    def within(self, radius: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        """Pairs (fingerprint, other in its shard) at most ``radius`` bits apart, in parts."""
        for start in range(0, len(self.prints), SEARCHES):
            who = np.arange(start, min(start + SEARCHES, len(self.prints)))
            node = self.root[who]
            while len(who):
                apart = np.bitwise_count(self.prints[who] ^ self.prints[node]).astype(np.int64)
                near = (apart <= radius) & (who != node)
                yield who[near], node[near]
                low = np.searchsorted(self.slots, node * 65 + np.maximum(apart - radius, 0))
                high = np.searchsorted(self.slots, node * 65 + np.minimum(apart + radius, 64), "right")
                many = high - low
                skip = np.repeat(np.cumsum(many) - many, many)
                who = np.repeat(who, many)
                node = self.nodes[np.repeat(low, many) + np.arange(len(who)) - skip]


def merge_labels(labels: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Give the linked items ``a`` and ``b`` and all that share their labels one label."""
    while len(a):
        x, y = labels[a], labels[b]
        differ = x != y
        a, b, x, y = a[differ], b[differ], x[differ], y[differ]
        np.minimum.at(labels, np.maximum(x, y), np.minimum(x, y))
        while (labels != (jumped := labels[labels])).any():
            labels = jumped
    return labels


def _shard_links(radius: int):
    """Links that connect each shard's near fingerprints: one per fingerprint at most."""
    def links(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[np.ndarray] = []

        def solve(rows: np.ndarray) -> pa.RecordBatch:
            prints = np.ascontiguousarray(rows[1]).view(np.uint64)
            trees, labels = ShardTrees(rows[0], prints), np.arange(len(prints))
            for a, b in trees.within(radius):
                labels = merge_labels(labels, a, b)
            linked = np.flatnonzero(labels != np.arange(len(labels)))
            return pa.record_batch([pa.array(rows[1][linked]), pa.array(rows[1][labels[linked]])], names=["a", "b"])

        for batch in batches:
            held.append(np.stack([c.to_numpy(zero_copy_only=False) for c in batch.columns]))
            if sum(h.shape[1] for h in held) >= 200_000:
                rows = np.concatenate(held, axis=1)
                cut = np.searchsorted(rows[0], rows[0][-1])  # the last shard may go on
                held = [rows[:, cut:]]
                if cut:
                    yield solve(rows[:, :cut])
        if held:
            yield solve(np.concatenate(held, axis=1))
    return links


def _split_crowded(rows: DataFrame, radius: int, crowd: int) -> DataFrame:
    """Deal shards of more than ``crowd`` fingerprints again, so that no task holds one whole.

    With every bit dealt in turn to radius + 1 masks, near fingerprints agree on all
    bits of one mask at least, so they still meet. Other shards stay as they are.
    """
    crowded = rows.groupBy("shard").count().where(F.col("count") > crowd).select("shard", F.lit(True).alias("crowded"))
    masks = [sum(1 << bit for bit in range(i, 64, radius + 1)) for i in range(radius + 1)]
    again = F.array(*[F.xxhash64("shard", F.lit(i), F.col("print").bitwiseAND(mask - (mask >> 63 << 64)))
                      for i, mask in enumerate(masks)])
    keys = F.when(F.col("crowded"), again).otherwise(F.array(F.xxhash64("shard")))
    return rows.join(crowded, "shard", "left").select(F.explode(keys).alias("shard"), "print")


def near_fingerprints(prints: DataFrame, radius: int = 3, crowd: int = CROWD) -> DataFrame:
    """Links that connect all distinct fingerprints within ``radius`` bits: columns ``a`` and ``b``.

    ``prints`` has one column of distinct signed 64-bit fingerprints. With the
    64 bits cut into radius + 2 blocks, near fingerprints agree on two blocks
    at least, so they meet in the shard of one such pair. Shards of more than
    ``crowd`` fingerprints are split.
    """
    blocks = radius + 2
    edges = [64 * i // blocks for i in range(blocks + 1)]
    value = F.col(prints.columns[0])
    part = [F.shiftrightunsigned(value, lo).bitwiseAND((1 << (hi - lo)) - 1) for lo, hi in zip(edges, edges[1:])]
    pairs = list(combinations(range(blocks), 2))
    # The pair's number stands above both blocks' bits, so shards of different pairs never mix.
    widest = max(hi - lo for lo, hi in zip(edges, edges[1:]))
    shards = F.array(*[
        F.lit(n << (2 * widest)) + F.shiftleft(part[i], widest) + part[j]
        for n, (i, j) in enumerate(pairs)])
    rows = prints.select(F.explode(shards).alias("shard"), value.alias("print"))
    rows = _split_crowded(rows, radius, crowd).repartition("shard").sortWithinPartitions("shard")
    return rows.mapInArrow(_shard_links(radius), "a long, b long").distinct()


def near_duplicate_groups(documents: DataFrame, shingle: int = 3, radius: int = 3) -> DataFrame:
    """Groups of documents whose fingerprints are linked by steps of at most ``radius`` bits.

    Reads ``doc_id`` and ``text``; returns ``doc_id``, ``fingerprint`` (long)
    and ``component_id``, the smallest document id of the group, for every row.
    Null, empty and blank texts have fingerprint zero and are linked like any
    other. Rows without an id keep a null id and lend none to their group.
    """
    rows = settled(documents.select("doc_id", fingerprint(F.col("text"), shingle).alias("fingerprint")), "prints")
    distinct = rows.groupBy("fingerprint").agg(F.min("doc_id").alias("first"))
    distinct = settled(distinct, "distinct-prints")
    roots = connected_components(near_fingerprints(distinct.select("fingerprint"), radius))
    groups = distinct.join(roots.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
    groups = groups.withColumn("root", F.coalesce("root", "fingerprint"))
    first = groups.groupBy("root").agg(F.min("first").alias("component_id"))
    groups = groups.join(first, "root").select("fingerprint", "component_id")
    return rows.join(groups, "fingerprint").select("doc_id", "fingerprint", "component_id")
