"""Near-duplicate embeddings by collision counting over sorted projections.

Two vectors of high cosine stay close on every random line, others only on a
few. Within a shard, each line's projections are sorted; around every query's
own value lies a window, and a pair's collisions are the lines on which one
lies in the other's window. Pairs with as many collisions as the wanted recall
allows are verified in double precision.

Shards keep this from comparing all with all. They are cells between random
planes, drawn several times so that close vectors share a cell at least once;
the planes grow with the logarithm of the table and hold a cell's size steady.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.components import connected_components
from transitlake.llm.simhash import merge_labels
from transitlake.llm.storage import settled

#: Random lines, and half a window's width on them for unit vectors.
LINES, WINDOW = 24, 0.45
#: Vectors wanted in a cell; larger cells are compared in blocks of BLOCK vectors.
CELL, BLOCK = 512, 2048
SEED = 7


def collisions_needed(cosine: float, recall: float = 0.998) -> int:
    """The most collisions that pairs of this cosine still reach with the chance ``recall``."""
    near = math.erf(WINDOW / math.sqrt(2 * (2 - 2 * cosine) + 1e-12))
    chance = 0.0
    for count in range(LINES, 0, -1):
        chance += math.comb(LINES, count) * near ** count * (1 - near) ** (LINES - count)
        if chance >= recall:
            return count
    return 0


def cells_needed(vectors: int, cosine: float, recall: float = 0.985) -> tuple[int, int]:
    """Planes per cell and draws of planes for a table of this many vectors."""
    planes = min(40, max(0, math.ceil(math.log2(max(vectors, 1) / CELL))))
    together = (1 - math.acos(cosine) / math.pi) ** planes
    return planes, 1 if together > recall else math.ceil(math.log(1 - recall) / math.log(1 - together))


def count_collisions(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Collisions of every vector of ``a`` with every one of ``b``, from their projections."""
    counts = np.zeros((len(a), len(b)), np.uint8)
    for x, y in zip(a.T, b.T):
        order = np.argsort(y, kind="stable")
        place = np.empty(len(y), np.int32)
        place[order] = np.arange(len(y), dtype=np.int32)
        low = np.searchsorted(y[order], x - WINDOW).astype(np.int32)
        high = np.searchsorted(y[order], x + WINDOW, "right").astype(np.int32)
        # One unsigned comparison: places below the window wrap to large numbers.
        counts += (place[None, :] - low[:, None]).view(np.uint32) < (high - low).view(np.uint32)[:, None]
    return counts


def _units(blobs: list[bytes]) -> np.ndarray:
    x = np.frombuffer(b"".join(blobs), "<f4").reshape(len(blobs), -1).astype(np.float64)
    x = x / np.abs(x).max(1, keepdims=True)
    return x / np.sqrt((x * x).sum(1, keepdims=True))


def _serialize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Vectors as bytes; null for those that link with nothing."""
    for batch in batches:
        blobs = []
        for v in batch[1].to_pylist():
            x = np.array([np.nan] if v is None or None in v else v, "<f4")
            blobs.append(x.tobytes() if len(x) and np.isfinite(x).all() and x.any() else None)
        yield pa.record_batch([batch[0], pa.array(blobs, pa.binary())], names=["vec_id", "vector"])


def _cells(planes: int, draws: int):
    """One row per vector and draw; ``cells`` lists the vector's cell in every draw."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                ids, copies, blobs = (c.to_pylist() for c in batch.slice(at, 1024).columns)
                sizes = np.array([len(b) for b in blobs])
                for size in np.unique(sizes):
                    mine = np.flatnonzero(sizes == size)
                    x = _units([blobs[i] for i in mine])
                    normal = np.random.default_rng(SEED).standard_normal((x.shape[1], draws, max(planes, 1)))
                    bits = np.einsum("nd,dtp->ntp", x, normal) > 0
                    cells = (bits[:, :, :planes] << np.arange(planes)).sum(2).astype("<i8")
                    for draw in range(draws):
                        yield pa.record_batch([
                            pa.array([f"{size}:{draw}:{c}" for c in cells[:, draw]]),
                            pa.array(np.full(len(mine), draw, np.int32)),
                            pa.array([ids[i] for i in mine], pa.int64()), pa.array([copies[i] for i in mine], pa.int64()),
                            pa.array([blobs[i] for i in mine], pa.binary()),
                            pa.array([c.tobytes() for c in cells], pa.binary()),
                        ], names=["cell", "draw", "id", "copies", "vector", "cells"])
    return run


def _linked(cosine: float):
    """One pair of blocks of a cell -> links of each vector there, and a neighbour towards its group."""
    needed = collisions_needed(cosine)

    def run(table: pa.Table) -> pa.Table:
        ids, copies = table["id"].to_numpy(), table["copies"].to_numpy()
        block, draw = table["block"].to_numpy(), table["draw"][0].as_py()
        x = _units(table["vector"].to_pylist())
        cells = np.frombuffer(b"".join(table["cells"].to_pylist()), "<i8").reshape(len(ids), -1)
        lines = np.random.default_rng(SEED + 1).standard_normal((x.shape[1], LINES))
        projected = x @ lines
        labels, links = np.arange(len(ids)), np.zeros(len(ids), np.int64)
        first = np.flatnonzero(block == table["low"][0].as_py())
        other = np.flatnonzero(block == table["high"][0].as_py())
        alone = table["alone"][0].as_py()
        for at in range(0, len(first), 512):
            rows = first[at:at + 512]
            i, j = np.nonzero(count_collisions(projected[rows], projected[other]) >= needed)
            i, j = rows[i], other[j]
            if alone:
                i, j = i[i < j], j[i < j]
            for part in range(0, len(i), 65536):
                a, b = i[part:part + 65536], j[part:part + 65536]
                seen = (cells[a, :draw] == cells[b, :draw]).any(1)
                near = ((x[a] * x[b]).sum(1) >= cosine) & ~seen
                a, b = a[near], b[near]
                np.add.at(links, a, copies[b])
                np.add.at(links, b, copies[a])
                labels = merge_labels(labels, a, b)
        found = np.flatnonzero(links)
        return pa.table({"id": ids[found], "links": links[found], "towards": ids[labels[found]]})
    return run


def near_vectors(embeddings: DataFrame, cosine: float = 0.95) -> DataFrame:
    """Links between vectors of at least this cosine, and the groups that they form.

    Reads ``vec_id`` and ``embedding`` (array of floats) only. Returns one row
    per vector: ``vec_id``, ``n_links`` (other vectors linked directly) and
    ``component_id`` (the smallest id reachable). Equal vectors are compared
    once and count as often as they occur. Vectors that are null, empty, zero
    or hold null or non-finite components link with nothing, and vectors of
    different lengths never link. An empty table gives no rows.
    """
    rows = embeddings.select(F.col("vec_id").cast("long"), F.col("embedding").cast("array<float>"))
    rows = settled(rows.mapInArrow(_serialize, "vec_id long, vector binary"), "vectors")
    distinct = settled(rows.where("vector is not null").groupBy("vector").agg(
        F.min("vec_id").alias("id"), F.count("*").alias("copies")), "distinct-vectors")
    planes, draws = cells_needed(distinct.count(), cosine)
    placed = settled(distinct.select("id", "copies", "vector").mapInArrow(
        _cells(planes, draws), "cell string, draw int, id long, copies long, vector binary, cells binary"), "cells")
    sizes = placed.groupBy("cell").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    blocks = placed.join(sizes.where("blocks > 0"), "cell").withColumn(
        "block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    blocks = blocks.withColumn("with", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)))
    blocks = blocks.withColumn("low", F.least("block", "with")).withColumn("high", F.greatest("block", "with"))
    blocks = blocks.withColumn("alone", F.col("low") == F.col("high"))
    found = settled(blocks.groupBy("cell", "low", "high").applyInArrow(
        _linked(cosine), "id long, links long, towards long"), "vector-links")
    roots = connected_components(found.select("id", "towards")).withColumnRenamed("node", "id")
    links = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = distinct.join(links, "id", "left").join(roots, "id", "left").select(
        "vector", (F.col("copies") - 1 + F.coalesce("links", F.lit(0))).alias("n_links"),
        F.coalesce("root", "id").alias("component_id"))
    return rows.join(groups, "vector", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        F.coalesce("component_id", "vec_id").alias("component_id"))
