"""Harmonic packing of tokenized documents into training sequences.

Lengths fall into reciprocal-capacity classes: class k holds the pieces longer
than 1/(k+1) and at most 1/k of a sequence, and k of them always fit together.
Every task fills its own sequences class by class, so packing needs no shuffle.
The room that a class leaves in a sequence is topped up from the next document,
which is cut there; a sequence therefore has no padding and at most one such cut.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.llm.chunks import TextEncoder
from transitlake.llm.storage import held, slices

#: Shorter pieces than 1/CLASSES of a sequence share the last class.
CLASSES = 32

PIECES = pa.schema([
    ("doc_id", pa.int64()), ("start", pa.int64()), ("length", pa.int64()),
    ("doc_tokens", pa.int64()), ("sequence_id", pa.int64()), ("offset", pa.int64()),
    ("ids", pa.binary()),
])


class HarmonicPacker:
    """Places documents one after another; holds only the pieces of unfinished sequences."""

    def __init__(self, capacity: int, first_sequence: int = 0):
        self.capacity = capacity
        self.sequence = first_sequence
        self.waiting: dict[int, list[tuple]] = {}
        self.open: list[tuple] = []
        self.room = 0

    def _close(self, pieces: list[tuple]) -> Iterator[tuple]:
        offset = 0
        for doc, start, ids, total in pieces:
            yield doc, start, len(ids), total, self.sequence, offset, ids.tobytes()
            offset += len(ids)
        self.sequence += 1

    def add(self, doc, ids: np.ndarray) -> Iterator[tuple]:
        """Take one document; yield the pieces of every sequence that it completes."""
        total, start = len(ids), 0
        while start < total:
            if self.room:
                take = min(self.room, total - start)
                self.open.append((doc, start, ids[start:start + take], total))
                self.room -= take
                start += take
                if not self.room:
                    yield from self._close(self.open)
                continue
            length = min(self.capacity, total - start)
            kind = min(self.capacity // length, CLASSES)
            peers = self.waiting.setdefault(kind, [])
            peers.append((doc, start, ids[start:start + length], total))
            start += length
            if len(peers) == kind:
                self.waiting[kind] = []
                self.room = self.capacity - sum(len(p[2]) for p in peers)
                self.open = peers
                if not self.room:
                    yield from self._close(peers)

    def finish(self) -> Iterator[tuple]:
        """Place what still waits, longest first; the last sequence is cut at powers of two."""
        rest = [p for kind in sorted(self.waiting) for p in self.waiting[kind]]
        if self.room:
            rest = self.open + rest
        left = sum(len(p[2]) for p in rest)
        self.waiting, self.open, self.room = {}, [], 0
        while left:
            size = self.capacity if left >= self.capacity else 1 << (left.bit_length() - 1)
            left -= size
            pieces = []
            while size:
                doc, start, ids, total = rest.pop(0)
                pieces.append((doc, start, ids[:size], total))
                if len(ids) > size:
                    rest.insert(0, (doc, start + size, ids[size:], total))
                size -= len(pieces[-1][2])
            yield from self._close(pieces)


def _encoder(spec: str) -> TextEncoder:
    """An encoder that finds new words' ids with the tokenizer's own model."""
    from tokenizers import Tokenizer

    model = Tokenizer.from_str(spec).model
    return TextEncoder(spec, lambda word: [t.id for t in model.tokenize(word)])


def pack_documents(documents: DataFrame, tokenizer_file: str, capacity: int = 2048,
                   end_id: int = 1) -> DataFrame:
    """Pack every document's ids, closed by ``end_id``, into sequences of ``capacity`` ids.

    Reads ``doc_id`` and ``text`` only. A null or empty text is a document of
    one id, repeated rows are packed each, an empty table gives no rows. The
    result has one row per piece: the document, where the piece starts in it,
    its length, the document's length, its sequence and offset there, and the
    ids as little-endian unsigned 32-bit integers. Every sequence is full,
    but for at most one per power of two in each task, whose length is that
    power: batches of equal lengths need no padding either.
    """
    with open(tokenizer_file, encoding="utf-8") as file:
        spec = documents.sparkSession.sparkContext.broadcast(file.read())
    end = np.array([end_id], "<u4").tobytes()

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = held(("packing", spec.value), lambda: _encoder(spec.value))
        packer = HarmonicPacker(capacity, TaskContext.get().partitionId() << 33)

        def batch_of(pieces: list[tuple]) -> pa.RecordBatch:
            columns = zip(*pieces)
            return pa.record_batch([pa.array(c, f.type) for c, f in zip(columns, PIECES)], schema=PIECES)

        for batch in slices(batches):
            pieces = []
            for doc, text in zip(batch[0].to_pylist(), batch[1].to_pylist()):
                pieces.extend(packer.add(doc, np.frombuffer(encoder.ids(text) + end, "<u4")))
            if pieces:
                yield batch_of(pieces)
        if pieces := list(packer.finish()):
            yield batch_of(pieces)

    rows = documents.select(F.col("doc_id").cast("long"), F.col("text").cast("binary"))
    return rows.mapInArrow(pack, "doc_id long, start long, length long, doc_tokens long, "
                                 "sequence_id long, offset long, ids binary")
