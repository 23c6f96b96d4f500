"""Text files that tasks write to a local or mounted disk by themselves.

Without its native library, Hadoop starts a process for each file and each
folder that it makes on such a disk, to set its permissions. For thousands of
small files this takes far longer than their lines do. Other storage keeps
Spark's own writers.
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterator

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row

#: What Spark calls a partition whose value is null or empty.
NO_NAME = "__HIVE_DEFAULT_PARTITION__"
WRITTEN = pa.schema([("feed", pa.string()), ("batch", pa.string()), ("path", pa.string())])


def write_files(lines: DataFrame, folder: str, header: str | None = None) -> list[Row]:
    """Write the ``value`` of each row as a line, one file for each feed and batch that a task has.

    ``folder`` is a new one. The rows of a batch follow each other. Returns feed,
    batch and path of the files; each attempt of a task writes files of its own,
    and those of attempts that failed are not among them. Executors need not have
    this package.
    """
    def runs(batch: pa.RecordBatch) -> Iterator[tuple[tuple[str, str], pa.Array]]:
        """The values of rows that follow each other with the same feed and batch."""
        feeds, names = batch.column("feed"), batch.column("batch")
        changes = pc.or_(pc.not_equal(feeds[1:], feeds[:-1]), pc.not_equal(names[1:], names[:-1]))
        starts = [0, *(n + 1 for n in pc.indices_nonzero(changes).to_pylist()), batch.num_rows]
        for start, end in zip(starts, starts[1:]):
            yield (feeds[start].as_py(), names[start].as_py()), batch.column("value").slice(start, end - start)

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        attempt, written, file = f"{folder}/{uuid.uuid4().hex}", [], None
        try:
            for batch in batches:
                for key, values in runs(batch) if batch.num_rows else ():
                    if not written or key != (written[-1]["feed"], written[-1]["batch"]):
                        if file:
                            file.close()
                        os.makedirs(attempt, exist_ok=True)
                        written.append({"feed": key[0], "batch": key[1], "path": f"{attempt}/{len(written)}"})
                        file = open(written[-1]["path"], "w", encoding="utf-8", newline="")
                        file.write("" if header is None else f"{header}\n")
                    file.write("\n".join(values.to_pylist()) + "\n")
        finally:
            if file:
                file.close()
        yield pa.RecordBatch.from_pylist(written, WRITTEN)

    return lines.select("feed", "batch", "value").mapInArrow(write, "feed string, batch string, path string").collect()


def partition_folder(row: Row) -> str:
    """The folder of a batch, its special characters written as Spark writes them."""
    feed, batch = [re.sub(r"""[\x01-\x1f"#%'*/:=?\\\x7f{\[\]^]""", lambda c: f"%{ord(c[0]):02X}", name) for name in row[:2]]
    return f"feed={feed}/batch={batch}"
