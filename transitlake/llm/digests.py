"""Digests of texts that are joined across many rows, without joining them in memory."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.types import StringType, StructField, StructType


def joined_digests(rows: DataFrame, keys: list[str], order: list[str], text: str, separator: str) -> DataFrame:
    """SHA-256 (lowercase hex) of each key's texts joined by ``separator`` in ``order``: ``keys`` and ``sha256``.

    Rows arrive sorted and pass through the hash one by one, so a key of any
    size needs no more memory than a row. Null texts count as empty.
    """
    between = separator.encode()

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now, running = None, None
        for batch in batches:
            ended = []
            for *key, value in zip(*(c.to_pylist() for c in batch.columns)):
                if key != now:
                    if now is not None:
                        ended.append([*now, running.hexdigest()])
                    now, running = key, hashlib.sha256()
                else:
                    running.update(between)
                running.update((value or "").encode())
            yield table(ended)
        if now is not None:
            yield table([[*now, running.hexdigest()]])

    fields = [rows.schema[k] for k in keys]
    names = [*keys, "sha256"]
    kinds = [*[_ARROW[f.dataType.simpleString()] for f in fields], pa.string()]

    def table(found: list[list]) -> pa.RecordBatch:
        return pa.record_batch([pa.array([r[n] for r in found], kind) for n, kind in enumerate(kinds)], names=names)

    sorted_rows = rows.repartition(*keys).sortWithinPartitions(*keys, *order).select(*keys, text)
    return sorted_rows.mapInArrow(digest, StructType([*fields, StructField("sha256", StringType())]))


_ARROW = {"bigint": pa.int64(), "int": pa.int32(), "string": pa.string(), "binary": pa.binary()}
