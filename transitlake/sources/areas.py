"""CSV batch areas on shared storage: write, read and list batch files.

An area is a folder with one folder per feed. A batch is one plain file in it,
``<area>/<feed>/<batch>``, as operators deliver them, or a partition folder
``<area>/feed=<feed>/batch=<batch>/``, which can take a batch in several parts.
``feed`` and ``batch`` always stay text. Writing replaces only the batches
present in the data.

Files are read by their headers: those with the same header form one group,
which Spark's CSV reader reads with its own schema. Values are written and read
exactly: blanks around a value are kept, a value holding a comma, quote or line
break is quoted with doubled quotes, a null is an empty field and an empty text
a pair of quotes.
"""

from __future__ import annotations

import csv
import io
import os
import re
import uuid
from collections.abc import Callable, Iterable
from concurrent.futures import ThreadPoolExecutor
from functools import reduce

from pyspark.sql import Column, DataFrame, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from transitlake.functions.casting import RAW_COLUMNS
from transitlake.session import PLAIN_FILES
from transitlake.sources.local_files import NO_NAME, partition_folder, write_files

PARTITION_COLUMNS = ["feed", "batch"]

# Options shared by the writer and the reader so a value reads back as written.
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "nullValue": "",
}

#: For a new folder that nobody reads before it is complete: tasks put their files in place, not the driver.
TASKS_COMMIT = {"mapreduce.fileoutputcommitter.algorithm.version": "2"}

#: Files whose headers are read, or which are renamed, at the same time.
FILE_THREADS = 16
#: A longer first line is no header.
HEADER_BYTES = 1 << 20
#: Endings of files that Hadoop's codecs read.
COMPRESSED = (".gz", ".bz2", ".deflate", ".lz4", ".snappy", ".zst", ".Z")

RAW_TEXT_SCHEMA = StructType([StructField(c, StringType()) for c in RAW_COLUMNS])


def with_partition_columns(schema: StructType) -> StructType:
    """The schema of an area: file columns followed by text ``feed`` and ``batch``."""
    return StructType([*schema.fields,
                       *[StructField(c, StringType()) for c in PARTITION_COLUMNS]])


# File system access: paths, headers and renames only, never the contents of files -------

def file_system(spark: SparkSession, path: str):
    """The Hadoop file system of a path, and the path as an object of it."""
    hadoop_path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return hadoop_path.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), hadoop_path


def on_disk(spark: SparkSession, path: str) -> str | None:
    """The plain name of a path on a local or mounted disk, None for other storage."""
    fs, hadoop_path = file_system(spark, path)
    return fs.makeQualified(hadoop_path).toUri().getPath() if fs.getUri().getScheme() == "file" else None


def plain_path(path: str) -> str:
    """The path of a file on a disk without its scheme."""
    return re.sub("^file:/+", "/", path)


def file_context(spark: SparkSession, path: str):
    """The Hadoop file context of a path, whose renames replace nothing unless told to."""
    fs, _ = file_system(spark, path)
    return spark.sparkContext._jvm.org.apache.hadoop.fs.FileContext.getFileContext(
        fs.getUri(), spark.sparkContext._jsc.hadoopConfiguration())


def rename_options(spark: SparkSession, *names: str):
    """An array of Hadoop's rename options."""
    kind = spark.sparkContext._jvm.org.apache.hadoop.fs.Options.Rename
    options = spark.sparkContext._gateway.new_array(kind, len(names))
    for n, name in enumerate(names):
        options[n] = getattr(kind, name)
    return options


def existing(spark: SparkSession, paths: list[str]) -> list[str]:
    """The paths that exist on their file system."""
    return [p for p in paths for fs, path in [file_system(spark, p)] if fs.exists(path)]


def on_files(work: Callable, items: Iterable) -> list:
    """Results of short file system calls, several at a time."""
    with ThreadPoolExecutor(FILE_THREADS) as pool:
        return list(pool.map(work, items))


def _first_line(path: str) -> str:
    with open(path, "rb") as file:
        return re.split(b"\r\n|\r|\n", file.readline(HEADER_BYTES), maxsplit=1)[0].decode("utf-8", "replace")


def first_lines(spark: SparkSession, paths: list[str]) -> list[str]:
    """The first lines of text files of one file system, which may be compressed; at most ``HEADER_BYTES`` of each are read."""
    if not paths:
        return []
    if on_disk(spark, paths[0]) and not any(p.endswith(COMPRESSED) for p in paths):
        return [_first_line(plain_path(p)) for p in paths]
    jvm = spark.sparkContext._jvm
    hadoop = jvm.org.apache.hadoop
    # Looked up once: for small files, each of these takes longer than their first line.
    make_path, make_reader, make_text = hadoop.fs.Path, hadoop.util.LineReader, hadoop.io.Text
    codecs = hadoop.io.compress.CompressionCodecFactory(spark.sparkContext._jsc.hadoopConfiguration())
    fs, _ = file_system(spark, paths[0])

    def first(path: str) -> str:
        file = make_path(path)
        codec, stream = codecs.getCodec(file), fs.open(file)
        reader = make_reader(codec.createInputStream(stream) if codec else stream)
        try:
            line = make_text()
            reader.readLine(line, HEADER_BYTES, HEADER_BYTES)
            return line.toString()
        finally:
            reader.close()

    return on_files(first, paths)


def header_names(line: str) -> tuple[str, ...]:
    """Column names of a header line, without a byte-order mark and blanks around names."""
    return tuple(n.strip(" \t\r\n\v\f﻿") for n in next(csv.reader([line.removeprefix("﻿")]), []))


# Writing ----------------------------------------------------------------------------------

def csv_lines(df: DataFrame, columns: list[str]) -> DataFrame:
    """Feed and batch of each row, and its ``columns`` as the line ``value`` of a CSV file."""
    names = [F.coalesce(F.nullif(c, F.lit("")), F.lit(NO_NAME)).alias(c) for c in PARTITION_COLUMNS]
    return df.select(*names, F.to_csv(F.struct(*[F.col(f"`{c}`") for c in columns]), CSV_OPTIONS).alias("value"))


def header_line(columns: list[str]) -> str:
    """The first line of a CSV file with these columns."""
    line = io.StringIO()
    csv.writer(line, lineterminator="").writerow(columns)
    return line.getvalue()


def write_batches(df: DataFrame, root: str, columns: list[str] | None = None,
                  fmt: str = "csv") -> bool:
    """Write each (feed, batch) of ``df`` as a partition folder under ``root``.

    Rows are rebalanced on (feed, batch): adaptive execution gathers small
    batches so each is written by one task, and splits a very large batch
    over several tasks (several part files in its folder) instead of
    funnelling it through one. Batches absent from ``df`` are left untouched.

    A new area is written beside its place and renamed as a whole, which spares
    it one rename per batch. Returns whether the area is new, and so holds
    nothing but ``df``.
    """
    spark = df.sparkSession
    columns = columns or [c for c in df.columns if c not in PARTITION_COLUMNS]
    out = df.select(*[F.col(f"`{c}`") for c in columns], *PARTITION_COLUMNS).hint("rebalance", *PARTITION_COLUMNS)
    writer = out.write.partitionBy(*PARTITION_COLUMNS).format(fmt).options(
        **PLAIN_FILES, **CSV_OPTIONS if fmt == "csv" else {})
    if existing(spark, [root]):
        writer.mode("overwrite").option("partitionOverwriteMode", "dynamic").save(root)
        return False
    staged = f"{root.rstrip('/')}-new-{uuid.uuid4().hex}"
    local = on_disk(spark, staged) if fmt == "csv" else None
    if local:
        lines = csv_lines(out, columns).sortWithinPartitions(*PARTITION_COLUMNS)
        os.makedirs(local)
        for row in write_files(lines, f"{local}/_new", header_line(columns)):
            folder = f"{local}/{partition_folder(row)}"
            os.makedirs(folder, exist_ok=True)
            os.rename(row["path"], f"{folder}/part-{uuid.uuid4().hex}.csv")
        fs, left = file_system(spark, f"{staged}/_new")
        fs.delete(left, True)
    else:
        writer.options(**TASKS_COMMIT).save(staged)
    context = file_context(spark, staged)
    path = spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    context.rename(path(staged), path(root), rename_options(spark))
    return True


def write_batch_files(df: DataFrame, root: str, columns: list[str] | None = None) -> bool:
    """Write each (feed, batch) of ``df`` as the plain file ``<root>/<feed>/<batch>`` with a header.

    One task writes a batch, row by row, since it is one file. All are written to
    a new folder first, and whole files are then renamed to their place, where
    each replaces an older file of its name in one step. Other files stay.
    Returns whether the area is new, and so holds nothing but ``df``.
    """
    new = not existing(df.sparkSession, [root])
    columns = columns or [c for c in df.columns if c not in PARTITION_COLUMNS]
    dealt = df.select(*columns, *PARTITION_COLUMNS).repartition(*PARTITION_COLUMNS)
    if on_disk(df.sparkSession, root):
        write_lines(csv_lines(dealt, columns).sortWithinPartitions(*PARTITION_COLUMNS), root, header_line(columns))
    else:
        staged = f"{root.rstrip('/')}/_new-{uuid.uuid4().hex}"
        dealt.write.partitionBy(*PARTITION_COLUMNS).options(**CSV_OPTIONS, **TASKS_COMMIT).csv(staged)
        place_files(df.sparkSession, staged, root)
    return new


def write_lines(lines: DataFrame, root: str, header: str | None = None) -> None:
    """Write the ``value``s of each feed and batch as the lines of the plain file ``<root>/<feed>/<batch>``.

    A task has all rows of its batches, in order. Only files on a disk can get a ``header`` before them.
    """
    staged = f"{root.rstrip('/')}/_new-{uuid.uuid4().hex}"
    local = on_disk(lines.sparkSession, staged)
    if local:
        place_files(lines.sparkSession, staged, root, write_files(lines, local, header))
    else:
        lines.write.partitionBy(*PARTITION_COLUMNS).options(**TASKS_COMMIT).text(staged)
        place_files(lines.sparkSession, staged, root)


def place_files(spark: SparkSession, staged: str, root: str, files: list[Row] | None = None) -> None:
    """Rename files in ``staged``, a folder of this run, to ``<root>/<feed>/<batch>`` of the same storage.

    These are ``files`` (feed, batch, path), by default all that lie there as an area.
    """
    context, make_path = file_context(spark, staged), spark.sparkContext._jvm.org.apache.hadoop.fs.Path
    fs, folder = file_system(spark, staged)
    options = rename_options(spark, "OVERWRITE")
    local = on_disk(spark, root)
    rows = batch_files(spark, staged).select("feed", "batch", "path").collect() if files is None else files
    for feed in {r["feed"] for r in rows}:
        os.makedirs(f"{local}/{feed}", exist_ok=True) if local else fs.mkdirs(make_path(f"{root.rstrip('/')}/{feed}"))

    def place(row) -> None:
        # Hadoop also replaces the checksums that it may keep beside an older file.
        if local and not os.path.exists(f"{local}/{row['feed']}/{row['batch']}"):
            os.rename(plain_path(row["path"]), f"{local}/{row['feed']}/{row['batch']}")
            return
        source, target = make_path(row["path"]), make_path(f"{root.rstrip('/')}/{row['feed']}/{row['batch']}")
        # The plain rename is the faster one; file systems on which it can't replace a file refuse it.
        if not fs.rename(source, target):
            context.rename(source, target, options)

    on_files(place, rows)
    fs.delete(folder, True)


# Listing ----------------------------------------------------------------------------------

_PARTITION = r"^feed=([^/]*)/batch=([^/]*)/[^/]*$"


def named(path: Column, root: str) -> list[Column]:
    """``feed`` and ``batch`` of a file of the area at ``root``: its folder and name, or its partition folders."""
    root = re.sub(r"^[a-zA-Z][a-zA-Z0-9+.-]*:/+", "/", root).rstrip("/") + "/"
    within = F.substr(path, F.locate(root, path) + F.lit(len(root)))
    name = F.substring_index(within, "/", -1)
    folder = F.substr(within, F.lit(1), F.length(within) - F.length(name) - 1)

    def text(group: int, plain: Column) -> Column:
        # Spark writes special characters of partition names as %XX.
        escaped = F.replace(F.regexp_extract(within, _PARTITION, group), F.lit("+"), F.lit("%2B"))
        return F.when(within.startswith("feed=") & within.rlike(_PARTITION), F.url_decode(escaped)).otherwise(plain)

    return [text(1, folder).alias("feed"), text(2, name).alias("batch")]


def batch_files(spark: SparkSession, root: str) -> DataFrame:
    """Every file of an area: feed, batch, path, length and modificationTime; contents are not read.

    Empty files hold no lines and are not listed.
    """
    if not existing(spark, [root]):
        return spark.createDataFrame(
            [], "feed string, batch string, path string, length bigint, modificationTime timestamp")
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    return files.select(*named(F.col("path"), root), "path", "length", "modificationTime")


def list_area(spark: SparkSession, root: str, area: str) -> DataFrame:
    """Listing of an area from storage: one row per (feed, batch).

    Columns as an area listing: area, feed, name, size_bytes, modified_at.
    File contents are not read (only paths, sizes and times). A missing
    area is an empty listing.
    """
    return batch_files(spark, root).groupBy("feed", "batch").agg(
        F.sum("length").alias("size_bytes"),
        F.max("modificationTime").cast("timestamp_ntz").alias("modified_at")).select(
        F.lit(area).alias("area"), "feed", F.col("batch").alias("name"), "size_bytes", "modified_at")


# Reading ----------------------------------------------------------------------------------

def by_layout(spark: SparkSession, paths: list[str]) -> dict[tuple[str, ...], list[str]]:
    """Paths grouped by the column names of their headers."""
    layouts: dict[tuple[str, ...], list[str]] = {}
    for path, line in zip(paths, first_lines(spark, paths)):
        layouts.setdefault(header_names(line), []).append(path)
    return layouts


def usable(names: tuple[str, ...], schema: StructType) -> bool:
    """Whether a header names every column of ``schema`` exactly once, in any case."""
    lowered = [n.lower() for n in names]
    return all(lowered.count(f.name.lower()) == 1 for f in schema.fields)


def passed_names(names: tuple[str, ...], schema: StructType, taken: Iterable[str]) -> dict[int, str]:
    """Names for the columns of a header that ``schema`` lacks, by position.

    An empty name becomes ``column_`` and its position, one that begins with an
    underscore follows ``column``, and one that is repeated or ``taken`` gets its position appended.
    """
    used = {f.name.lower() for f in schema.fields}
    seen = {t.lower() for t in taken}
    found = {}
    for n, name in enumerate(names):
        if name.lower() not in used:
            name = f"column{name}" if name.startswith("_") else name or f"column_{n + 1}"
            found[n] = f"{name}_{n + 1}" if name.lower() in seen else name
            seen.add(found[n].lower())
    return found


def read_by_header(spark: SparkSession, root: str, paths: list[str], schema: StructType = RAW_TEXT_SCHEMA,
                   multiline: bool = False, keep_unknown: bool = False, taken: Iterable[str] = (),
                   layouts: dict[tuple[str, ...], list[str]] | None = None) -> DataFrame | None:
    """Lines of CSV files of the area at ``root``, every column found by its name in the file's own header.

    Headers may be in any order and case, hold blanks around names, a byte-order
    mark and any number of further columns; ``keep_unknown`` passes those through
    as text, null where a file has none (``taken`` as in ``passed_names``). A file
    without all names of ``schema``, or with one of them twice, gives no lines; None
    without a usable file. Values that do not fit their type become null. Only
    values with line breaks need ``multiline``, which reads each file in one task.
    ``layouts`` are files or whole folders by their known column names; their headers aren't read.
    """
    options = CSV_OPTIONS | {"nullValue": "\u0000", "multiLine": str(multiline).lower(), "recursiveFileLookup": "true"}
    parts = []
    spelling: dict[str, str] = {}
    for names, files in (by_layout(spark, paths) if layouts is None else layouts).items():
        if not usable(names, schema):
            continue
        lowered = [n.lower() for n in names]
        columns = StructType([StructField(f"_{n}", StringType()) for n in range(len(names))])
        lines = spark.read.schema(columns).options(**options).csv([re.sub(r"([\\{}\[\]*?])", r"\\\1", f) for f in files])
        path = F.url_decode(F.replace("_metadata.file_path", F.lit("+"), F.lit("%2B")))
        unknown = passed_names(names, schema, [*taken, *PARTITION_COLUMNS]) if keep_unknown else {}
        parts.append(lines.select(
            *[F.col(f"_{lowered.index(f.name.lower())}").try_cast(f.dataType).alias(f.name) for f in schema.fields],
            *[F.col(f"_{n}").alias(spelling.setdefault(name.lower(), name)) for n, name in unknown.items()],
            *named(path, root)))
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else None


def rejected_files(spark: SparkSession, files: DataFrame, schema: StructType = RAW_TEXT_SCHEMA) -> DataFrame:
    """Of an area's ``batch_files``, those that ``read_by_header`` can't use: feed, name and their header."""
    rows = [(r["feed"], r["batch"], r["path"]) for r in files.toLocalIterator()]
    unusable = {p: names for names, paths in by_layout(spark, [r[2] for r in rows]).items()
                if not usable(names, schema) for p in paths}
    return spark.createDataFrame([(feed, batch, ",".join(unusable[p])) for feed, batch, p in rows if p in unusable],
                                 "feed string, name string, header string")
