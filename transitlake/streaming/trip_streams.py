"""Structured Streaming jobs over trip lines landing as files.

Every job reads a folder of files as a stream, keeps its progress and state
in a checkpoint folder, and writes through a sink that is safe to replay:
either Spark's exactly-once file sink, or ``foreachBatch`` writing whole
keyed rows or whole batches, so a micro-batch that is run again after a
restart writes the same result again. Stopping a query and starting it again
with the same checkpoint resumes where it stopped; files already seen are
not read again.

The streams run with ``trigger(availableNow=True)`` by default: they take
everything that has landed in bounded micro-batches and stop, which is how a
scheduled incremental job runs. Passing another trigger keeps them running.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructField, StructType, TimestampType

from transitlake.functions.casting import RAW_COLUMNS, calendar_date, cast_trips
from transitlake.functions.labels import clean_label
from transitlake.operators.enrich import PROCESSED_COLUMNS, enrich_trips
from transitlake.operators.lifecycle import read_listed
from transitlake.sources import tables
from transitlake.sources.areas import (RAW_TEXT_SCHEMA, existing, named, read_by_header, with_partition_columns,
                                       write_batches)

TRIP_KEY = ["feed", *RAW_COLUMNS]


def line_stream(spark: SparkSession, landing: str, schema: StructType | str,
                fmt: str = "parquet", max_files: int | None = None) -> DataFrame:
    """Files of ``landing`` as a stream of rows, oldest modification time first.

    ``max_files`` bounds how many new files one micro-batch takes, so a large
    backlog is worked off in steady steps instead of one huge batch. CSV files
    with headers of their own go through ``land_files`` first.
    """
    reader = spark.readStream.option("latestFirst", "false").option("recursiveFileLookup", "true")
    if max_files is not None:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.schema(schema).format(fmt).load(landing)


def arrivals(spark: SparkSession, root: str, max_files: int | None = None) -> DataFrame:
    """Files that land in the area at ``root``, as a stream of feed, batch, path and landing time.

    Only the listing is read, never the contents.
    """
    files = line_stream(spark, root, "path string, modificationTime timestamp, length long, content binary",
                        "binaryFile", max_files)
    return files.select(*named(F.col("path"), root), "path", F.col("modificationTime").alias("landed"))


LANDED_SCHEMA = StructType([*with_partition_columns(RAW_TEXT_SCHEMA).fields, StructField("landed", TimestampType())])


def land_files(spark: SparkSession, raw_root: str, table_root: str, checkpoint: str, max_files: int | None = None,
               trigger: dict | None = None, multiline: bool = False) -> StreamingQuery:
    """Turn raw CSV files, whatever their header layout, into a Parquet table of ``LANDED_SCHEMA`` as they land.

    The table can be read as a stream by ``line_stream``. Each micro-batch has a
    folder of its own, which a repeated micro-batch leaves as it is once complete.
    """
    def land(batch: DataFrame, batch_id: int) -> None:
        session, folder = batch.sparkSession, f"{table_root}/micro-{batch_id:010d}"
        if existing(session, [f"{folder}/_SUCCESS"]):
            return
        files = batch.persist()
        lines = read_by_header(session, raw_root, [r["path"] for r in files.toLocalIterator()], multiline=multiline)
        if lines is not None:
            landed = files.select("feed", "batch", "landed").groupBy("feed", "batch").agg(F.max("landed").alias("landed"))
            lines.join(landed, ["feed", "batch"]).select(LANDED_SCHEMA.fieldNames()).write.mode("overwrite").parquet(folder)
        files.unpersist()

    writer = (arrivals(spark, raw_root, max_files).writeStream.foreachBatch(land)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def _start(writer, trigger: dict | None) -> StreamingQuery:
    return writer.trigger(**(trigger or {"availableNow": True})).start()


STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
DISK_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def _start_with_state_on_disk(spark: SparkSession, writer, trigger: dict | None) -> StreamingQuery:
    """Start a query with RocksDB state; it takes the session's settings as they are when it starts."""
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, DISK_STORE)
    try:
        return _start(writer, trigger)
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


# Running totals ------------------------------------------------------------------

ROUTE_TOTALS_SCHEMA = ("feed string, route string, lines bigint, total_delay bigint, "
                       "total_passengers bigint")


def route_totals_rows(lines: DataFrame) -> DataFrame:
    """Lines, delay and passenger totals per (feed, clean route); null routes left out."""
    typed = cast_trips(lines).withColumn("route", clean_label(F.col("Route")))
    return (typed.where(F.col("route").isNotNull())
            .groupBy("feed", "route")
            .agg(F.count(F.lit(1)).alias("lines"),
                 F.coalesce(F.sum("Delay"), F.lit(0)).cast("bigint").alias("total_delay"),
                 F.coalesce(F.sum("Passengers"), F.lit(0)).cast("bigint")
                 .alias("total_passengers")))


def route_totals(lines: DataFrame, table_root: str, checkpoint: str,
                 trigger: dict | None = None) -> StreamingQuery:
    """Keep the route totals table at ``table_root`` current from a line stream.

    The running totals live in the streaming aggregation's state (partial
    sums per task before the shuffle, so a hot route costs one small row per
    task). Each micro-batch emits the new totals of the routes it touched and
    upserts them by (feed, route), which is idempotent when a batch is
    replayed after a restart.
    """
    totals = route_totals_rows(lines)

    def upsert(batch: DataFrame, _batch_id: int) -> None:
        tables.upsert(batch.sparkSession, table_root, batch, ["feed", "route"], group_by=["feed"])

    writer = (totals.writeStream.outputMode("update").foreachBatch(upsert)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)


def read_route_totals(spark: SparkSession, table_root: str) -> DataFrame:
    return tables.read_table(spark, table_root, ROUTE_TOTALS_SCHEMA)


# De-duplication ------------------------------------------------------------------

def dedup_trips(lines: DataFrame, sink: str, checkpoint: str,
                trigger: dict | None = None) -> StreamingQuery:
    """Let each distinct trip (feed plus the nine raw values) through once.

    The seen trips are the state of ``dropDuplicates``, spread over the
    shuffle partitions by a hash of the whole trip, so no key is hot. They lie
    on the executors' disks and in the checkpoint, since they grow with the
    stream. The file sink commits each micro-batch exactly once.
    """
    first = lines.select(*TRIP_KEY).dropDuplicates(TRIP_KEY)
    writer = (first.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _start_with_state_on_disk(lines.sparkSession, writer, trigger)


# Event-time windows --------------------------------------------------------------

DAILY_WINDOW_COLUMNS = ["feed", "route", "day", "trips", "avg_delay", "max_delay",
                        "passengers"]


def daily_delay_windows(lines: DataFrame, sink: str, checkpoint: str,
                        lateness: str = "40 days", trigger: dict | None = None
                        ) -> StreamingQuery:
    """Daily delay windows per (feed, clean route), in service-day event time.

    A line's event time is its service day. The watermark trails the latest
    day seen by ``lateness``; a window is written once the watermark passes
    its end and is never changed afterwards, and lines for a day the
    watermark has already passed are dropped. The default lateness spans a
    month-long batch file. Lines without a valid day or route are left out.
    Days stand for UTC days inside the windows, so the result is the same in
    every session time zone.

    Lines for a day after their file landed are typing errors, which would
    close the windows of all days before them. A second query writes them as
    they came to ``<sink>-ahead``, with its own checkpoint
    ``<checkpoint>-ahead``. With a trigger that ends by itself it is done when
    this returns; otherwise it runs on among the session's active streams.
    ``lines`` come from files, straight or with their time in ``landed``.
    """
    if "landed" not in lines.columns:
        lines = lines.withColumn("landed", F.col("_metadata.file_modification_time"))
    # The latest day anywhere on earth at that time, 14 hours ahead of UTC.
    landing_day = F.date_from_unix_date(F.floor((F.unix_seconds("landed") + 14 * 3600) / 86400).cast("int"))
    ahead = _start(lines.where(calendar_date(F.col("Date")) > landing_day).writeStream.format("parquet").outputMode("append")
                   .option("checkpointLocation", f"{checkpoint}-ahead").option("path", f"{sink}-ahead"), trigger)
    if not trigger or {"availableNow", "once"} & set(trigger):
        ahead.awaitTermination()
    typed = (cast_trips(lines)
             .withColumns({"route": clean_label(F.col("Route")),
                           "event_time": F.timestamp_seconds(F.unix_date("Date") * F.lit(86400))})
             .where((F.col("Date") <= landing_day) & F.col("route").isNotNull()))
    windows = (typed.withWatermark("event_time", lateness)
               .groupBy("feed", "route", F.window("event_time", "1 day"))
               .agg(F.count(F.lit(1)).alias("trips"),
                    F.avg("Delay").alias("avg_delay"),
                    F.max("Delay").alias("max_delay"),
                    F.coalesce(F.sum("Passengers"), F.lit(0)).cast("bigint")
                    .alias("passengers"))
               .select("feed", "route", F.date_from_unix_date(
                   (F.unix_seconds("window.start") / 86400).cast("int")).alias("day"),
                       "trips", "avg_delay", "max_delay", "passengers"))
    writer = (windows.writeStream.format("parquet").outputMode("append")
              .option("checkpointLocation", checkpoint).option("path", sink))
    return _start(writer, trigger)


# Enrichment of landing batch files ----------------------------------------------

def enrich_stream(spark: SparkSession, raw_root: str, processed_root: str,
                  checkpoint: str, max_files: int | None = None,
                  trigger: dict | None = None, multiline: bool = False) -> StreamingQuery:
    """Enrich raw batch files of ``raw_root`` as they land, in landing order.

    The stream only tells which batches received new files. Each micro-batch
    re-reads those batches whole from the raw area, so route statistics
    cover every line of a batch even when it landed in several pieces, and
    rewrites exactly those batches in the processed area (dynamic partition
    overwrite). Rewriting a whole batch is idempotent, so a micro-batch run
    again after a restart leaves the same files; the checkpoint records which
    files were seen, so they are not processed again. ``multiline`` is that of
    ``read_listed``.
    """
    def rewrite(batch: DataFrame, _batch_id: int) -> None:
        session = batch.sparkSession
        touched = batch.select("feed", "batch").distinct()
        whole = read_listed(session, raw_root, touched, multiline=multiline)
        write_batches(enrich_trips(whole), processed_root, PROCESSED_COLUMNS)

    writer = (arrivals(spark, raw_root, max_files).writeStream.foreachBatch(rewrite)
              .option("checkpointLocation", checkpoint))
    return _start(writer, trigger)
