"""Incremental enrichment, re-processing and retention over CSV batch areas.

All jobs follow one pattern: decide with a join over listings which batches
to touch, read only those batch directories, do the work for all of them in
one plan, and write each batch whole with dynamic partition overwrite, so
every other batch of the target area stays as it was. Re-running a job with
the same inputs writes the same files, which makes an interrupted run safe
to repeat.

Retention moves and removes files only in areas that the run has staged itself
(``transitlake.sources.staged``): files are copied, the copies compared, and only
then are the originals removed.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (DateType, DoubleType, IntegerType, LongType, StringType,
                               StructField, StructType)

from transitlake.functions.labels import archived_batch
from transitlake.operators import zones
from transitlake.operators.enrich import PROCESSED_COLUMNS, enrich_trips
from transitlake.sources.areas import (PARTITION_COLUMNS, RAW_TEXT_SCHEMA, batch_files, list_area, read_by_header, rejected_files,
                                       with_partition_columns, write_batch_files, write_batches)
from transitlake.sources.staged import StagedAreas

_TYPES = {
    "Date": DateType(), "Passengers": IntegerType(), "Delay": IntegerType(),
    "Year": IntegerType(), "Month": IntegerType(), "Day": IntegerType(),
    "AverageDelay": DoubleType(), "AveragePassengers": DoubleType(), "TotalTrips": LongType(),
}
PROCESSED_SCHEMA = StructType([StructField(c, _TYPES.get(c, StringType()))
                               for c in PROCESSED_COLUMNS])


def _empty(spark: SparkSession, schema: StructType) -> DataFrame:
    return spark.createDataFrame([], with_partition_columns(schema))


def read_listed(spark: SparkSession, root: str, batches: DataFrame, schema: StructType = RAW_TEXT_SCHEMA,
                multiline: bool = False, keep_unknown: bool = False) -> DataFrame:
    """Lines of the listed (feed, batch) pairs that an area holds, columns found by header name.

    Files in partition folders, as ``write_batches`` makes them, may hold line
    breaks in quoted values. Plain files may with ``multiline``; without it, a
    quote left open in a delivered file spoils only its own line. With
    ``keep_unknown``, columns beside those of ``schema`` come along as text. Only
    file paths and headers reach the driver, as Spark's own file index holds them.
    """
    wanted = batches.select("feed", "batch").distinct()
    files = batch_files(spark, root).where("length > 0").join(wanted, ["feed", "batch"], "left_semi")
    whole, by_line = [], []
    for row in files.select("path", (F.lit(multiline) | F.contains("path", F.lit("/batch="))).alias("whole")).collect():
        (whole if row["whole"] else by_line).append(row["path"])
    parts = [read_by_header(spark, root, paths, schema, paths is whole, keep_unknown, PROCESSED_COLUMNS)
             for paths in (whole, by_line)]
    parts = [p for p in parts if p is not None]
    return reduce(lambda a, b: a.unionByName(b, allowMissingColumns=True), parts) if parts else _empty(spark, schema)


def _write_and_read(spark: SparkSession, enriched: DataFrame, processed_root: str, batches: DataFrame,
                    keep_unknown: bool = False) -> DataFrame:
    """Write enriched batches and return them from storage; a new area is read as one folder, whose columns are known."""
    if not write_batches(enriched, processed_root):
        return read_listed(spark, processed_root, batches, PROCESSED_SCHEMA, keep_unknown=keep_unknown)
    columns = tuple(c for c in enriched.columns if c not in PARTITION_COLUMNS)
    return read_by_header(spark, processed_root, [], PROCESSED_SCHEMA, True, keep_unknown, PROCESSED_COLUMNS,
                          {columns: [processed_root]})


def enrich_batches(spark: SparkSession, raw_root: str, processed_root: str, batches: DataFrame,
                   multiline: bool = False, keep_unknown: bool = False) -> DataFrame:
    """Enrich the given raw batches and replace exactly their processed files.

    Returns the processed rows of those batches as read back from storage.
    Statistics are computed per (feed, batch, Route) over the whole batch.
    ``multiline`` and ``keep_unknown`` are those of ``read_listed``, here and in
    the jobs below; unknown columns are written behind the processed ones.
    """
    raw = read_listed(spark, raw_root, batches, multiline=multiline, keep_unknown=keep_unknown)
    return _write_and_read(spark, enrich_trips(raw), processed_root, batches, keep_unknown)


def write_enriched(spark: SparkSession, lines: DataFrame, processed_root: str) -> DataFrame:
    """Enrich trip lines, write each of their batches to the processed area and return it as written."""
    return _write_and_read(spark, enrich_trips(lines), processed_root, lines.select("feed", "batch"))


def enrich_by_header(spark: SparkSession, raw_root: str, processed_root: str,
                     multiline: bool = False) -> tuple[DataFrame, DataFrame]:
    """Enrich every raw file whatever its header layout, unknown columns included.

    Returns the processed rows, and the files without a usable header (feed,
    name, header), which stop none of the others.
    """
    files = batch_files(spark, raw_root).where("length > 0")
    return (enrich_batches(spark, raw_root, processed_root, files, multiline, keep_unknown=True),
            rejected_files(spark, files))


def process_pending(spark: SparkSession, raw_root: str, processed_root: str,
                    listing: DataFrame | None = None, multiline: bool = False) -> DataFrame:
    """Enrich every raw batch without a processed file of the same name.

    ``listing`` is an area listing holding the raw and processed areas; by
    default both are listed from storage. A second run finds nothing
    pending (every written batch is then listed as processed) and writes
    nothing.
    """
    if listing is None:
        listing = list_area(spark, raw_root, zones.RAW).unionByName(
            list_area(spark, processed_root, zones.PROCESSED))
    pending = zones.pending_batches(listing)
    if pending.isEmpty():
        return _empty(spark, PROCESSED_SCHEMA)
    return enrich_batches(spark, raw_root, processed_root, pending, multiline)


def reprocess_batches(spark: SparkSession, raw_root: str, processed_root: str,
                      batches: DataFrame, multiline: bool = False) -> DataFrame:
    """Re-enrich the chosen (feed, batch) pairs, replacing only their output."""
    return enrich_batches(spark, raw_root, processed_root, batches, multiline)


def rebuild_processed(spark: SparkSession, raw_root: str, raw_archive_root: str,
                      processed_root: str, listing: DataFrame, multiline: bool = False) -> DataFrame:
    """Rebuild the processed output of every raw batch kept, live or archived.

    Archived raw files are read from their archive directories and carry
    their batch name again; each kept batch's processed file is replaced,
    and processed batches without a kept raw file are left alone.
    """
    live = zones.manifest(listing, zones.RAW)
    archived = listing.where(F.col("area") == zones.RAW_ARCHIVE).select(
        "feed", F.col("name").alias("batch"))
    lines = read_listed(spark, raw_root, live, multiline=multiline)
    old = read_listed(spark, raw_archive_root, archived, multiline=multiline).withColumn(
        "batch", archived_batch(F.col("batch")))
    # A batch both live and archived holds the same lines twice; keep the live copy.
    old = old.join(live, ["feed", "batch"], "left_anti")
    enriched = enrich_trips(lines.unionByName(old))
    return _write_and_read(spark, enriched.select(*PROCESSED_COLUMNS, "feed", "batch"), processed_root,
                           zones.kept_raw_batches(listing))


def write_raw_batches(spark: SparkSession, lines: DataFrame, raw_root: str) -> DataFrame:
    """Write trip lines as one CSV file per (feed, batch), named as the batch; return them read back."""
    columns = list(RAW_TEXT_SCHEMA.fieldNames())
    if write_batch_files(lines, raw_root, columns):
        written = read_by_header(spark, raw_root, [], multiline=True, layouts={tuple(columns): [raw_root]})
    else:
        written = read_listed(spark, raw_root, lines.select("feed", "batch").distinct(), multiline=True)
    return written.select("feed", "batch", *columns)


def ingest_raw_trips(spark: SparkSession, raw_root: str,
                     listing: DataFrame, multiline: bool = False) -> tuple[DataFrame, DataFrame]:
    """Lines of the raw files whose header is the nine expected names, and the rejects.

    Returns ``(lines, rejected)``; rejected files (feed, name, reason) are
    reported and never read.
    """
    checked = zones.header_check(listing)
    accepted = checked.where(F.col("ok")).select("feed", F.col("name").alias("batch"))
    rejected = checked.where(~F.col("ok")).select("feed", "name", "reason")
    return read_listed(spark, raw_root, accepted, multiline=multiline), rejected


# Retention: files move and go only in areas that the run has staged itself -----------------

def archive_area(areas: StagedAreas, area: str, run_ts: str = zones.DEFAULT_RUN_TS) -> DataFrame:
    """Move the files that the exactly-five rule picks to the area's archive; return (feed, name, archive_name)."""
    plan = zones.archive_plan(areas.listing(), area, run_ts).checkpoint()
    _to_archive(areas, plan.withColumn("area", F.lit(area)))
    return plan


def archive_keep_latest(areas: StagedAreas, run_ts: str = zones.DEFAULT_RUN_TS) -> DataFrame:
    """Move all but the newest two files of every live folder of five or more to its archive; return the plan."""
    plan = zones.retention_keep_latest(areas.listing(), run_ts).checkpoint()
    _to_archive(areas, plan)
    return plan


def _to_archive(areas: StagedAreas, plan: DataFrame) -> None:
    new_area = F.create_map(*[F.lit(x) for pair in zones.ARCHIVE_OF.items() for x in pair])[F.col("area")]
    areas.move(plan.select("area", "feed", "name", new_area.alias("new_area"), F.col("archive_name").alias("new_name")))


def restore_archived(areas: StagedAreas, batches: DataFrame | None = None) -> DataFrame:
    """Move archived files back to their live areas under their batch names; return what moved.

    ``batches`` (feed, batch) limits it; by default all return. The newest archived
    file of a batch returns unless its live folder lists that name. Names
    without the archive prefix stay, and a second call finds nothing to do.
    """
    listing = areas.listing()
    plan = zones.restore_plan(listing)
    if batches is not None:
        plan = plan.join(batches.select("feed", F.col("batch").alias("new_name")), ["feed", "new_name"], "left_semi")
    plan = plan.checkpoint()
    areas.move(plan)
    return plan


def purge_processed_raw(areas: StagedAreas) -> DataFrame:
    """Remove exactly the raw files with a processed twin; return them with their line counts."""
    plan = zones.purge_processed_raw(areas.listing(), data_lines(areas, zones.RAW)).checkpoint()
    areas.remove(plan.select(F.lit(zones.RAW).alias("area"), "feed", F.col("batch").alias("name")))
    return plan


def data_lines(areas: StagedAreas, area: str) -> DataFrame:
    """Feed and batch of every data line of an area; of its columns only the date is read."""
    files = batch_files(areas.spark, areas.path(area))
    return read_listed(areas.spark, areas.path(area), files, StructType([StructField("Date", StringType())]))


def scheduled_run(areas: StagedAreas, run_ts: str = zones.DEFAULT_RUN_TS) -> DataFrame:
    """One run as a scheduler starts it: enrich what is pending, archive both live areas, list the outcome.

    Returns one row per file that an area then holds: area, feed, name, ``lines``
    (data lines) and ``change``: ``archived`` by this run, ``written`` by it, or ``kept``.
    """
    listing = areas.listing()
    pending = zones.pending_batches(listing).join(batch_files(areas.spark, areas.path(zones.RAW)), ["feed", "batch"], "left_semi")
    enriched = enrich_trips(read_listed(areas.spark, areas.path(zones.RAW), pending.checkpoint()))
    areas.write(zones.PROCESSED, enriched, PROCESSED_COLUMNS)
    written = areas.listing().join(listing, ["area", "feed", "name"], "left_anti").withColumn("written", F.lit(True)).checkpoint()
    archived = reduce(DataFrame.unionAll, [
        archive_area(areas, area, run_ts).select(F.lit(zones.ARCHIVE_OF[area]).alias("area"), "feed", F.col("archive_name").alias("name"),
                                                 F.lit(True).alias("archived")) for area in (zones.PROCESSED, zones.RAW)])
    change = F.when(F.col("archived"), "archived").when(F.col("written"), "written").otherwise("kept")
    key = ["area", "feed", "name"]
    return with_lines(areas).join(written, key, "left").join(archived, key, "left").select(*key, "lines", change.alias("change"))


def with_lines(areas: StagedAreas) -> DataFrame:
    """Every file of the areas with its number of data lines."""
    counts = reduce(DataFrame.unionAll, [
        data_lines(areas, area).groupBy("feed", "batch").count().select(
            F.lit(area).alias("area"), "feed", F.col("batch").alias("name"), F.col("count").alias("lines")) for area in areas.names])
    return areas.listing().join(counts, ["area", "feed", "name"], "left").withColumn("lines", F.coalesce("lines", F.lit(0)))
