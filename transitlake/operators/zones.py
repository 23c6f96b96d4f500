"""Storage areas as tables: manifests, pending work, status and retention plans.

An area listing has one row per file: ``area`` (raw, processed, raw_archive
or processed_archive), ``feed`` (the folder, a retention zone), ``name``
(the batch name for live areas, ``archive_<stamp>-<batch>`` in archives),
``size_bytes``, ``modified_at`` and ``first_line`` (the CSV header). It can
come from a storage inventory or from :func:`transitlake.sources.areas.list_area`.

Every decision the original notebooks made with Python lists (what is
pending, what is done, what to archive) is a join or grouped aggregation
over such listings, so it runs for any number of feeds in one plan and can
be inspected before anything is moved.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.casting import RAW_COLUMNS
from transitlake.functions.labels import archive_name, archived_batch

RAW, PROCESSED = "raw", "processed"
RAW_ARCHIVE, PROCESSED_ARCHIVE = "raw_archive", "processed_archive"
AREAS = [RAW, PROCESSED, RAW_ARCHIVE, PROCESSED_ARCHIVE]
ARCHIVE_OF = {RAW: RAW_ARCHIVE, PROCESSED: PROCESSED_ARCHIVE}

# The original retention rule: a folder with exactly this many files moves
# the first few (by name) to its archive.
RETENTION_FOLDER_FILES = 5
RETENTION_MOVED = 3
# The variant keeps the newest files of a folder holding at least the limit.
KEEP_LATEST = 2

DEFAULT_RUN_TS = "2023-07-31 12:00:00"


def manifest(listing: DataFrame, area: str) -> DataFrame:
    """(feed, batch) for every file an area lists, names exactly as listed."""
    return listing.where(F.col("area") == area).select("feed", F.col("name").alias("batch"))


def raw_manifest(listing: DataFrame) -> DataFrame:
    return manifest(listing, RAW)


def processed_manifest(listing: DataFrame) -> DataFrame:
    return manifest(listing, PROCESSED)


def pending_batches(listing: DataFrame) -> DataFrame:
    """Raw files of a feed with no processed file of the same name."""
    return raw_manifest(listing).join(processed_manifest(listing), ["feed", "batch"],
                                      "left_anti")


def completed_batches(listing: DataFrame) -> DataFrame:
    """Raw files of a feed that already have a processed file of the same name."""
    return raw_manifest(listing).join(processed_manifest(listing), ["feed", "batch"],
                                      "left_semi")


def batch_status(listing: DataFrame) -> DataFrame:
    """Per (feed, batch name): which of the four areas list it, and whether it is done.

    Archived names are mapped back to their batch name first, so one
    aggregation over the whole listing answers every area at once.
    """
    named = listing.select("feed", "area", archived_batch(F.col("name")).alias("_b"),
                           F.col("name"))
    named = named.withColumn(
        "batch", F.when(F.col("area").isin(RAW_ARCHIVE, PROCESSED_ARCHIVE), F.col("_b"))
        .otherwise(F.col("name")))

    def held(area: str) -> Column:
        return F.max(F.col("area") == area).alias(f"in_{area}")

    agg = named.groupBy("feed", "batch").agg(*[held(a) for a in AREAS])
    return agg.withColumn("done", F.col("in_processed") | F.col("in_processed_archive"))


def zone_batch_counts(listing: DataFrame) -> DataFrame:
    """Files per (area, feed folder), 0 for an area where the feed has none."""
    feeds = listing.select("feed").distinct()
    grid = feeds.select(F.explode(F.array(*[F.lit(a) for a in AREAS])).alias("area"), "feed")
    counts = listing.groupBy("area", "feed").agg(F.count(F.lit(1)).alias("files"))
    return (grid.join(counts, ["area", "feed"], "left")
            .select("area", "feed", F.coalesce("files", F.lit(0)).cast("bigint").alias("files")))


def _folder_positions(listing: DataFrame, areas: list[str],
                      keep: Column) -> DataFrame:
    """Files of live folders with their position by name and the folder size.

    Folder sizes come from a grouped count; only folders that pass ``keep``
    (a condition on ``n``) are ranked, so the window sorts a handful of
    file names per folder, never trip data.
    """
    live = listing.where(F.col("area").isin(*areas)).select("area", "feed", "name")
    sizes = live.groupBy("area", "feed").agg(F.count(F.lit(1)).alias("n")).where(keep)
    chosen = live.join(sizes, ["area", "feed"])
    order = Window.partitionBy("area", "feed").orderBy("name")
    return chosen.withColumn("position", F.row_number().over(order).cast("int"))


def retention_candidates(listing: DataFrame, areas: list[str] | None = None) -> DataFrame:
    """The exactly-five rule: first three names of every live folder holding five files."""
    ranked = _folder_positions(listing, areas or [RAW, PROCESSED],
                               F.col("n") == RETENTION_FOLDER_FILES)
    return (ranked.where(F.col("position") <= RETENTION_MOVED)
            .select("area", "feed", "name", "position"))


def retention_keep_latest(listing: DataFrame, run_ts: str = DEFAULT_RUN_TS,
                          areas: list[str] | None = None) -> DataFrame:
    """Folders with five or more files archive all but their newest two names."""
    ranked = _folder_positions(listing, areas or [RAW, PROCESSED],
                               F.col("n") >= RETENTION_FOLDER_FILES)
    return (ranked.where(F.col("position") <= F.col("n") - KEEP_LATEST)
            .select("area", "feed", "name", "position",
                    archive_name(F.to_timestamp(F.lit(run_ts)), F.col("name"))
                    .alias("archive_name")))


def archive_plan(listing: DataFrame, area: str, run_ts: str = DEFAULT_RUN_TS) -> DataFrame:
    """(feed, name, archive_name) of the files the exactly-five rule moves from one area."""
    chosen = retention_candidates(listing, [area])
    return chosen.select("feed", "name", archive_name(F.to_timestamp(F.lit(run_ts)),
                                                      F.col("name")).alias("archive_name"))


def restore_plan(listing: DataFrame) -> DataFrame:
    """The archived files that can return to their live areas, with their new area and name.

    Per feed and batch the last archived name counts, unless the live area lists the batch.
    """
    live_of = F.create_map(*[F.lit(x) for live, archive in ARCHIVE_OF.items() for x in (archive, live)])
    archived = listing.where(F.col("area").isin(*ARCHIVE_OF.values()) & F.col("name").startswith("archive_")).select(
        "area", "feed", "name", live_of[F.col("area")].alias("new_area"), archived_batch(F.col("name")).alias("new_name"))
    last = archived.groupBy("area", "feed", "new_area", "new_name").agg(F.max("name").alias("name"))
    held = listing.select(F.col("area").alias("new_area"), "feed", F.col("name").alias("new_name"))
    return last.join(held, ["new_area", "feed", "new_name"], "left_anti").select("area", "feed", "name", "new_area", "new_name")


EXPECTED_HEADER = RAW_COLUMNS


def header_check(listing: DataFrame) -> DataFrame:
    """Why each raw file would be accepted or rejected, from its header line.

    One leading byte-order mark and one trailing carriage return are
    dropped, the line is split at commas and each name trimmed; names
    compare without case against the nine raw columns in order.
    """
    line = F.regexp_replace(F.regexp_replace(F.col("first_line"), "^\ufeff", ""), "\r$", "")
    names = F.transform(F.split(line, ",", -1),
                        lambda x: F.lower(F.regexp_replace(x, r"^\s+|\s+$", "")))
    expected = F.array(*[F.lit(c.lower()) for c in EXPECTED_HEADER])
    reason = (F.when(F.col("first_line").isNull(), F.lit("empty"))
              .when(F.size(names) != len(EXPECTED_HEADER), F.lit("columns"))
              .when(names != expected, F.lit("names"))
              .otherwise(F.lit("ok")))
    raw = listing.where(F.col("area") == RAW)
    return raw.select("feed", "name", (reason == "ok").alias("ok"), reason.alias("reason"))


def out_of_order_files(listing: DataFrame) -> DataFrame:
    """Raw files overtaken by files of later batches that landed earlier.

    ``overtaken_by`` counts, per file, the files of its feed with a larger
    name and a strictly earlier ``modified_at``. Rather than pairing every
    two files of a folder, files are ranked by name and counted the way a
    merge sort counts inversions: at level L, the files sharing
    ``rank >> (L+1)`` split into a left half and a right half by bit L of
    the rank, and each left file counts the right files landed before it
    with one running sum ordered by time. Every pair of files is counted at
    exactly one level, so the sum over the log2(n) levels is exact while
    the work stays n log n rows.
    """
    raw = listing.where(F.col("area") == RAW).select("feed", "name", "modified_at")
    by_name = Window.partitionBy("feed").orderBy("name")
    ranked = raw.withColumns({"_rank": F.row_number().over(by_name) - 1,
                              "_n": F.count(F.lit(1)).over(Window.partitionBy("feed"))})
    levels = F.sequence(F.lit(0), F.greatest(F.ceil(F.log2(F.col("_n"))).cast("int") - 1,
                                             F.lit(0)))
    split = ranked.withColumn("_level", F.explode(levels)).withColumns({
        "_parent": F.expr("shiftright(_rank, _level + 1)"),
        "_right": F.expr("shiftright(_rank, _level) & 1").cast("int"),
    })
    block = ["feed", "_level", "_parent"]
    upto = (Window.partitionBy(*block).orderBy("modified_at")
            .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    same_time = Window.partitionBy(*block, "modified_at")
    earlier_right = F.sum("_right").over(upto) - F.sum("_right").over(same_time)
    counted = split.withColumn("_c", F.when(F.col("_right") == 0, earlier_right)
                               .otherwise(F.lit(0)))
    return (counted.groupBy("feed", "name", "modified_at")
            .agg(F.sum("_c").cast("bigint").alias("overtaken_by"))
            .where(F.col("overtaken_by") > 0))


def purge_processed_raw(listing: DataFrame, raw_lines: DataFrame) -> DataFrame:
    """Raw files with a processed twin, with their line counts (0 when empty).

    ``raw_lines`` holds the raw area's lines with ``feed`` and ``batch``;
    counts are grouped first, so the join meets one row per batch.
    """
    done = completed_batches(listing)
    counts = raw_lines.groupBy("feed", "batch").agg(F.count(F.lit(1)).alias("lines"))
    return (done.join(counts, ["feed", "batch"], "left")
            .select("feed", "batch", F.coalesce("lines", F.lit(0)).cast("bigint")
                    .alias("lines")))


def kept_raw_batches(listing: DataFrame) -> DataFrame:
    """(feed, batch) of every raw batch still kept, live or archived."""
    live = manifest(listing, RAW)
    archived = listing.where(F.col("area") == RAW_ARCHIVE).select(
        "feed", archived_batch(F.col("name")).alias("batch"))
    return live.unionByName(archived).distinct()
