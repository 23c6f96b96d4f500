"""Enrichment of raw trip lines into the 18 processed columns.

The processed layout keeps the original order: ``Route`` first, then the
other raw columns in raw order (``ArrivalTime`` repaired in place), then the
derived columns, then the per-batch route statistics. ``feed`` and ``batch``
close each row so that every batch of every feed runs in one plan.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from transitlake.functions import clock, labels
from transitlake.functions.casting import cast_trips
from transitlake.sources import tables

BATCH_KEY = ["feed", "batch"]

PROCESSED_COLUMNS = [
    "Route", "Date", "TransportType", "DepartureTime", "ArrivalTime", "Passengers",
    "DepartureStation", "ArrivalStation", "Delay", "Year", "Month", "Day",
    "CurrentDelay", "CategoryLate", "PeakHours", "AverageDelay", "AveragePassengers",
    "TotalTrips",
]


def with_clocks(df: DataFrame) -> DataFrame:
    """Parse both clocks once and add the journey columns built on them.

    Adds ``_dh, _dm`` (departure), ``_ah, _am`` (arrival as given),
    ``_rh, _rm`` (arrival repaired), ``_journey`` (minutes to the repaired
    arrival, the original CurrentDelay) and ``_elapsed`` (minutes to the
    unrepaired arrival). Callers select what they need.
    """
    df = clock.with_clock(df, "DepartureTime", "_d")
    df = clock.with_clock(df, "ArrivalTime", "_a")
    rh, rm = clock.repaired_parts(F.col("_ah"), F.col("_am"))
    df = df.withColumns({"_rh": rh, "_rm": rm})
    departure = clock.departure_minute(F.col("DepartureTime"))
    return df.withColumns({
        "_journey": clock.elapsed(departure, F.col("_rh"), F.col("_rm")),
        "_elapsed": clock.elapsed(departure, F.col("_ah"), F.col("_am")),
    })


def derive_trip_columns(typed: DataFrame) -> DataFrame:
    """Date parts, repaired arrival, journey time and both labels, every row kept."""
    df = with_clocks(typed)
    return df.withColumns({
        "Year": F.year("Date"),
        "Month": F.month("Date"),
        "Day": F.dayofmonth("Date"),
        "CurrentDelay": clock.format_duration(F.col("_journey")),
        "CategoryLate": labels.delay_category(F.pmod(F.col("_journey"), F.lit(60))),
        "PeakHours": labels.peak_label(F.col("Passengers")),
        "ArrivalTime": clock.format_clock(F.col("_rh"), F.col("_rm")),
    })


def route_statistics(typed: DataFrame, keys: list[str] | None = None,
                     with_count: bool = False) -> DataFrame:
    """AverageDelay, AveragePassengers and TotalTrips (the sum of delays).

    Grouped by ``keys`` plus ``Route`` as exact text; lines with a null Route
    form no group. Partial aggregation runs before the shuffle, so a hot
    route costs one small partial row per task.
    """
    keys = BATCH_KEY if keys is None else keys
    aggs = [
        F.avg("Delay").alias("AverageDelay"),
        F.avg("Passengers").alias("AveragePassengers"),
        F.sum("Delay").alias("TotalTrips"),
    ]
    if with_count:
        aggs.append(F.count(F.lit(1)).alias("TripCount"))
    return typed.where(F.col("Route").isNotNull()).groupBy(*keys, "Route").agg(*aggs)


def enrich_trips(raw: DataFrame) -> DataFrame:
    """Raw text lines to the processed columns, statistics per (feed, batch, Route).

    The statistics are a small aggregate joined back on its keys; a null
    Route matches nothing and keeps null statistics. Adaptive execution
    broadcasts the aggregate when it is small and splits skewed keys when
    it is not. Columns that ``raw`` has beside the nine follow the processed ones.
    """
    typed = cast_trips(raw)
    stats = route_statistics(typed)
    enriched = derive_trip_columns(typed).join(stats, [*BATCH_KEY, "Route"], "left")
    unknown = [F.col(f"`{c}`") for c in raw.columns if c not in PROCESSED_COLUMNS and c not in BATCH_KEY]
    return enriched.select(*PROCESSED_COLUMNS, *unknown, *BATCH_KEY)


def route_batch_stats(raw: DataFrame) -> DataFrame:
    """One row per (feed, batch, Route) with the original statistics."""
    return route_statistics(cast_trips(raw)).select(
        *BATCH_KEY, "Route", "AverageDelay", "AveragePassengers", "TotalTrips")


def route_trip_count(raw: DataFrame) -> DataFrame:
    """The original statistics plus TripCount, the real number of lines."""
    return route_statistics(cast_trips(raw), with_count=True).select(
        *BATCH_KEY, "Route", "AverageDelay", "AveragePassengers", "TotalTrips", "TripCount")


def route_stats_all_batches(raw: DataFrame) -> DataFrame:
    """Route statistics over all batches of a feed instead of one file."""
    typed = cast_trips(raw).where(F.col("Route").isNotNull())
    return typed.groupBy("feed", "Route").agg(
        F.avg("Delay").alias("AverageDelay"),
        F.avg("Passengers").alias("AveragePassengers"),
        F.sum("Delay").alias("TotalDelay"),
        F.count(F.lit(1)).alias("TripCount"),
        F.countDistinct("batch").alias("batches"),
    )


def recorded_delay_category(raw: DataFrame) -> DataFrame:
    """Delay category computed from the recorded Delay column."""
    typed = cast_trips(raw)
    return typed.select(*BATCH_KEY, "Delay",
                        labels.delay_category(F.col("Delay")).alias("DelayCategory"))


def normalize_arrival(raw: DataFrame) -> DataFrame:
    """Raw and repaired arrival clock of every line."""
    return raw.select(*BATCH_KEY, F.col("ArrivalTime").alias("raw_arrival"),
                      clock.normalize_arrival(F.col("ArrivalTime")).alias("ArrivalTime"))


def true_elapsed_time(raw: DataFrame) -> DataFrame:
    """Journey minutes to the unrepaired arrival, losing no hour after midnight."""
    return with_clocks(raw).select(*BATCH_KEY, "DepartureTime", "ArrivalTime",
                                   F.col("_elapsed").alias("elapsed_minutes"))


def peak_hours_by_hour(raw: DataFrame) -> DataFrame:
    """Per (feed, batch, departure hour): trips, mean passengers and peak label."""
    typed = cast_trips(raw).withColumn("hour", clock.departure_hour(F.col("DepartureTime")))
    agg = typed.where(F.col("hour").isNotNull()).groupBy(*BATCH_KEY, "hour").agg(
        F.count(F.lit(1)).alias("trips"), F.avg("Passengers").alias("avg_passengers"))
    return agg.withColumn("PeakHours", labels.peak_label(F.col("avg_passengers")))


def category_late_counts(raw: DataFrame) -> DataFrame:
    """Lines per (feed, batch, original delay category), null its own category."""
    journey = with_clocks(raw.select(*BATCH_KEY, "DepartureTime", "ArrivalTime"))
    return (journey.select(*BATCH_KEY, labels.delay_category(
                F.pmod(F.col("_journey"), F.lit(60))).alias("CategoryLate"))
            .groupBy(*BATCH_KEY, "CategoryLate").agg(F.count(F.lit(1)).alias("lines")))


def peak_share_by_route(raw: DataFrame) -> DataFrame:
    """Share of peak-labelled lines per (feed, batch, Route)."""
    typed = cast_trips(raw).where(F.col("Route").isNotNull()).withColumn(
        "peak", labels.peak_label(F.col("Passengers")))
    agg = typed.groupBy(*BATCH_KEY, "Route").agg(
        F.count(F.lit(1)).alias("lines"),
        F.count(F.when(F.col("peak") == labels.PEAK, 1)).alias("peak_lines"),
        F.count("peak").alias("_labelled"),
    )
    return agg.select(*BATCH_KEY, "Route", "lines", "peak_lines",
                      F.when(F.col("_labelled") > 0,
                             F.col("peak_lines") / F.col("_labelled")).alias("peak_share"))


def merge_route_stats(spark, table_root: str, raw: DataFrame) -> DataFrame:
    """Merge the batches of ``raw`` into the route statistics table.

    Every (feed, batch) present in ``raw`` loses all its earlier rows and
    gets its current statistics, so a route that vanished from a re-merged
    batch leaves the table; other batches are untouched. Each call writes
    one new table version with the groups of its batch names only, so a merge
    is atomic.
    """
    batches = raw.select(*BATCH_KEY).distinct()
    return tables.upsert(spark, table_root, route_batch_stats(raw), BATCH_KEY, replaced=batches, group_by=["batch"])
