"""Removal of lines that repeat across documents, with levelled sorted runs.

Documents arrive in batches. The line hashes of a new batch meet those of all
runs in a merge join. Those that no run holds become a run of their own, in
order, each with its number of documents and the last of them; the others are
noted as repeats. When a level holds enough runs, they are merged into one run
of the next level, so that a corpus of many batches is read in few runs. At the
end, a line that too many documents hold stays only in the last of them.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.storage import by_slices, release, settled, slices

HASHES = "doc_id long, line binary"


def line_key(line: bytes, least: int) -> bytes | None:
    """Hash of a line without outer white space and case; null below ``least`` code points."""
    key = line.strip().lower()
    if len(key) < least or (len(key) < 4 * least and len(key.decode()) < least):
        return None
    return xxhash.xxh3_128_digest(key)


def _hash_lines(least: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        release()
        for batch in slices(batches):
            docs, keys = [], []
            for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                found = {line_key(line, least) for line in text.split(b"\n")} - {None}
                docs += [doc] * len(found)
                keys += found
            yield pa.record_batch([pa.array(docs, pa.int64()), pa.array(keys, pa.binary())], names=["doc_id", "line"])
    return run


class LineRuns:
    """Sorted runs of (line, documents, last document) on levels; ``fan`` runs are merged into one.

    A line is in one run only, that of the batch which brought it first. What
    later batches add to it is in ``repeats``.
    """

    def __init__(self, fan: int = 4):
        self.fan = fan
        self.levels: list[list[DataFrame]] = []
        self.repeats: list[DataFrame] = []

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    @staticmethod
    def _merged(runs: list[DataFrame]) -> DataFrame:
        rows = runs[0]
        for run in runs[1:]:
            rows = rows.union(run)
        return rows.groupBy("line").agg(F.sum("documents").alias("documents"), F.max("last").alias("last"))

    def add(self, lines: DataFrame) -> None:
        """Add a batch of (doc_id, line) rows, whose documents no other batch holds."""
        once = lines.distinct().groupBy("line").agg(F.count("*").alias("documents"), F.max("doc_id").alias("last"))
        if not self.runs():
            self._put(once, 0)
            return
        held = reduce(DataFrame.union, [run.select("line") for run in self.runs()]).withColumn("held", F.lit(True))
        met = settled(once.join(held.hint("merge"), "line", "left"), "met-lines")
        self.repeats.append(met.where("held").drop("held"))
        self._put(met.where("held is null").drop("held"), 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(settled(run.sortWithinPartitions("line"), f"run-{level}"))
        if len(self.levels[level]) == self.fan:
            runs, self.levels[level] = self.levels[level], []
            self._put(self._merged(runs), level + 1)

    def frequent(self, least: int) -> DataFrame:
        """Lines that ``least`` documents or more hold, over all batches."""
        return self._merged(self.runs() + self.repeats).where(F.col("documents") >= least)


def _kept(least: int):
    """Whole text and hashes to drop -> kept text and line counts."""
    def clean(rows: list[tuple[bytes | None, list[bytes] | None]]) -> Iterator[tuple[str, int, int]]:
        for text, drop in rows:
            lines = (text or b"").split(b"\n")
            kept = lines
            if drop:
                gone = set(drop)
                kept = [line for line in lines if line_key(line, least) not in gone]
            yield b"\n".join(kept), len(lines), len(lines) - len(kept)
    return clean


def drop_repeated_lines(documents: DataFrame, least_chars: int = 40, least_documents: int = 5,
                        batches: int = 4) -> DataFrame:
    """Every row of ``documents`` with its cleaned text in the struct column ``cleaned``.

    The struct holds ``text``, ``n_lines`` (before) and ``n_dropped``. A line
    counts without outer white space and case. Lines of ``least_chars`` code
    points or more that ``least_documents`` documents hold go from all but the
    largest ``doc_id``; all other lines stay as they are. A null or empty text
    is one empty line. Rows without an id are kept whole and not counted; rows
    that repeat an id count as one document. An existing column ``cleaned`` is
    replaced.
    """
    known = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    known = known.where("doc_id is not null and text is not null")
    hashed = settled(known.mapInArrow(_hash_lines(least_chars), HASHES), "lines")
    low, high = hashed.agg(F.min("doc_id"), F.max("doc_id")).first()
    runs = LineRuns()
    span = ((high or 0) - (low or 0)) // batches + 1
    for n in range(batches):
        begin = (low or 0) + n * span
        runs.add(hashed.where(F.col("doc_id").between(begin, begin + span - 1)))
    frequent = settled(runs.frequent(least_documents), "frequent-lines")
    drops = hashed.join(frequent, "line").where("doc_id < last").groupBy("doc_id").agg(
        F.collect_set("line").alias("__drop")).withColumnRenamed("doc_id", "__doc")
    clean = _kept(least_chars)
    sliced = by_slices(lambda rows: pa.StructArray.from_arrays(
        [pa.array(c, t) for c, t in zip(
            list(zip(*clean((r["text"], r["drop"]) for r in rows.to_pylist()))) or [[], [], []],
            [pa.binary(), pa.int64(), pa.int64()])], names=["text", "n_lines", "n_dropped"]))

    def run(rows: pa.Array) -> pa.Array:
        release()
        return sliced(rows)

    udf = F.arrow_udf(run, "text binary, n_lines long, n_dropped long")
    joined = documents.join(drops, documents["doc_id"] == drops["__doc"], "left")
    done = joined.withColumn("cleaned", udf(F.struct(F.col("text").cast("binary").alias("text"),
                                                     F.col("__drop").alias("drop"))))
    return done.drop("__drop", "__doc").withColumn("cleaned", F.struct(
        F.col("cleaned.text").cast("string").alias("text"), "cleaned.n_lines", "cleaned.n_dropped"))
