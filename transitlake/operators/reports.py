"""Reports over distinct trips: daily, monthly, station, histogram and top-k views.

Every report starts from :func:`typed_trips` (each distinct trip once, typed
values, clean labels) and sums them in each task before the shuffle. Windows run
only over already-aggregated rows (days of a route, stations of a feed), so
no window partition ever holds raw lines of a hot key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import clock
from transitlake.functions.labels import PEAK_PASSENGERS, delay_category
from transitlake.operators.enrich import with_clocks
from transitlake.operators.trips import typed_trips
from transitlake.sources import tables

LONG_DELAY_MINUTES = 20


def _month(c: Column) -> Column:
    return F.date_format(c, "yyyy-MM")


def _count() -> Column:
    return F.count(F.lit(1))


def _top_k(df: DataFrame, part: list[str], order: list[Column], k: int) -> DataFrame:
    w = Window.partitionBy(*part).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= k)


def daily_route_delay(raw: DataFrame) -> DataFrame:
    """Per (feed, route, day): trips, mean and max delay, passengers."""
    trips = typed_trips(raw).where(F.col("route").isNotNull() & F.col("Date").isNotNull())
    return trips.groupBy("feed", "route", F.col("Date").alias("day")).agg(
        _count().alias("trips"), F.avg("Delay").alias("avg_delay"),
        F.max("Delay").alias("max_delay"), F.sum("Passengers").alias("passengers"))


def delay_category_distribution(raw: DataFrame) -> DataFrame:
    """Share of trips in each recorded-delay category per feed and month."""
    trips = typed_trips(raw).where(F.col("Date").isNotNull() & F.col("Delay").isNotNull())
    agg = trips.groupBy("feed", _month(F.col("Date")).alias("month"),
                        delay_category(F.col("Delay")).alias("category")).agg(
        _count().alias("trips"))
    total = F.sum("trips").over(Window.partitionBy("feed", "month"))
    return agg.withColumn("share", F.col("trips") / total)


def station_pair_flows(raw: DataFrame) -> DataFrame:
    """Origin-destination matrix per feed: trips, passengers and mean delay."""
    trips = typed_trips(raw).where(F.col("departure_station").isNotNull()
                                   & F.col("arrival_station").isNotNull())
    return trips.groupBy("feed", F.col("departure_station").alias("from_station"),
                         F.col("arrival_station").alias("to_station")).agg(
        _count().alias("trips"), F.sum("Passengers").alias("passengers"),
        F.avg("Delay").alias("avg_delay"))


def _departure_side(trips: DataFrame) -> DataFrame:
    return (trips.where(F.col("departure_station").isNotNull())
            .groupBy("feed", F.col("departure_station").alias("station"))
            .agg(_count().alias("departures"),
                 F.coalesce(F.sum("Passengers"), F.lit(0)).cast("bigint").alias("boardings")))


def station_activity(raw: DataFrame) -> DataFrame:
    """Per station: trips and passengers departing and arriving.

    Each trip gives one row for either end, so that the trips are made distinct only once.
    """
    people, none = F.coalesce("Passengers", F.lit(0)).cast("bigint"), F.lit(0).cast("bigint")

    def end(station: str, departures: int, boardings: Column, alightings: Column) -> Column:
        return F.struct(F.col(station).alias("station"), F.lit(departures).alias("departures"), F.lit(1 - departures).alias("arrivals"),
                        boardings.alias("boardings"), alightings.alias("alightings"))

    ends = typed_trips(raw).select("feed", F.inline(F.array(
        end("departure_station", 1, people, none), end("arrival_station", 0, none, people))))
    return ends.where(F.col("station").isNotNull()).groupBy("feed", "station").agg(
        *[F.sum(c).alias(c) for c in ("departures", "arrivals", "boardings", "alightings")])


def busiest_stations_top_k(raw: DataFrame, k: int = 10) -> DataFrame:
    """The k departure stations of each feed with the most boardings."""
    dep = _departure_side(typed_trips(raw))
    top = _top_k(dep, ["feed"], [F.col("boardings").desc(), F.col("station").asc()], k)
    return top.select("feed", F.col("rank").cast("int"), "station", "boardings")


def worst_routes_top_k(raw: DataFrame, k: int = 5, min_trips: int = 20) -> DataFrame:
    """The k routes with the highest mean delay per feed and month."""
    trips = typed_trips(raw).where(F.col("route").isNotNull() & F.col("Date").isNotNull()
                                   & F.col("Delay").isNotNull())
    agg = (trips.groupBy("feed", _month(F.col("Date")).alias("month"), "route")
           .agg(_count().alias("trips"), F.avg("Delay").alias("avg_delay"))
           .where(F.col("trips") >= min_trips))
    top = _top_k(agg, ["feed", "month"], [F.col("avg_delay").desc(), F.col("route").asc()], k)
    return top.select("feed", "month", F.col("rank").cast("int"), "route", "trips", "avg_delay")


def mode_share_monthly(raw: DataFrame) -> DataFrame:
    """Trips and passengers per mode, feed and month, with the passenger share."""
    trips = typed_trips(raw).where(F.col("Date").isNotNull() & F.col("mode").isNotNull())
    agg = trips.groupBy("feed", _month(F.col("Date")).alias("month"), "mode").agg(
        _count().alias("trips"),
        F.coalesce(F.sum("Passengers"), F.lit(0)).cast("bigint").alias("passengers"))
    total = F.sum("passengers").over(Window.partitionBy("feed", "month"))
    return agg.withColumn("passenger_share",
                          F.when(total != 0, F.col("passengers") / total))


def _monthly_route_delay(raw: DataFrame) -> DataFrame:
    trips = typed_trips(raw).where(F.col("route").isNotNull() & F.col("Date").isNotNull()
                                   & F.col("Delay").isNotNull())
    return trips.groupBy("feed", "route", F.trunc("Date", "month").alias("month_start")).agg(
        _count().alias("trips"), F.avg("Delay").alias("avg_delay"))


def monthly_route_trend(raw: DataFrame) -> DataFrame:
    """Each route's mean delay per month beside the calendar month before.

    The previous month comes from the row before in a window over the small
    monthly aggregate (one row per route and month), so the trips are read
    and grouped once; it counts only when it is exactly the month before.
    """
    cur = _monthly_route_delay(raw)
    order = Window.partitionBy("feed", "route").orderBy("month_start")
    before = F.lag("month_start").over(order)
    joined = cur.withColumn(
        "prev_avg_delay",
        F.when(before == F.add_months("month_start", -1), F.lag("avg_delay").over(order)))
    return joined.select("feed", "route", _month(F.col("month_start")).alias("month"), "trips",
                         "avg_delay", "prev_avg_delay",
                         (F.col("avg_delay") - F.col("prev_avg_delay")).alias("change"))


def rolling_route_delay_7d(raw: DataFrame) -> DataFrame:
    """Per route-day: trips and mean delay of the seven calendar days ending that day."""
    trips = typed_trips(raw).where(F.col("route").isNotNull() & F.col("Date").isNotNull()
                                   & F.col("Delay").isNotNull())
    daily = trips.groupBy("feed", "route", F.col("Date").alias("day")).agg(
        _count().alias("n"), F.sum("Delay").alias("total"))
    w = (Window.partitionBy("feed", "route").orderBy(F.unix_date("day"))
         .rangeBetween(-6, 0))
    return daily.select("feed", "route", "day",
                        F.sum("n").over(w).alias("window_trips"),
                        (F.sum("total").over(w) / F.sum("n").over(w)).alias("rolling_avg_delay"))


def hourly_load_profile(raw: DataFrame) -> DataFrame:
    """Per (feed, mode, departure hour): trips, mean passengers and peak share."""
    trips = typed_trips(raw).withColumn("hour", clock.departure_hour(F.col("DepartureTime")))
    agg = trips.where(F.col("hour").isNotNull()).groupBy("feed", "mode", "hour").agg(
        _count().alias("trips"), F.avg("Passengers").alias("avg_passengers"),
        F.count(F.when(F.col("Passengers") >= PEAK_PASSENGERS, 1)).alias("_peak"),
        F.count("Passengers").alias("_known"))
    return agg.select("feed", "mode", "hour", "trips", "avg_passengers",
                      F.when(F.col("_known") > 0, F.col("_peak") / F.col("_known"))
                      .alias("peak_share"))


def route_delay_cube(raw: DataFrame) -> DataFrame:
    """Trips, passengers and delay over every subset of feed, mode, route and month.

    ``grouped_by`` names a row's dimensions; the others are null. Trips are
    summed to the finest level first, so that only its rows are repeated for
    the 16 groupings.
    """
    levels = ["feed", "mode", "route", "month"]
    finest = typed_trips(raw).groupBy("feed", "mode", "route", _month(F.col("Date")).alias("month")).agg(
        _count().alias("trips"), F.sum("Passengers").alias("passengers"),
        F.sum("Delay").alias("total_delay"), F.count("Delay").alias("_known"))
    cube = finest.cube(*levels).agg(
        F.concat_ws(",", *[F.when(F.grouping(c) == 0, F.lit(c)) for c in levels]).alias("grouped_by"),
        *[F.coalesce(F.sum(c), F.lit(0)).alias(c) for c in ("trips", "passengers", "total_delay", "_known")])
    return cube.select("grouped_by", *levels, "trips", "passengers", "total_delay",
                       F.when(F.col("_known") > 0, F.col("total_delay") / F.col("_known")).alias("avg_delay"))


def route_headways(raw: DataFrame) -> DataFrame:
    """Per (feed, route): gaps in minutes between a day's consecutive departures.

    ``expected_wait`` is the mean wait of passengers who turn up at random.
    Departures are counted per minute first, so a window holds at most the
    minutes of one day; those in the same minute are 0 apart. Trips are dealt out
    once by route and day, and both steps stay there.
    """
    trips = typed_trips(raw).withColumn("minute", clock.departure_minute(F.col("DepartureTime"))).where(
        F.col("route").isNotNull() & F.col("Date").isNotNull() & F.col("minute").isNotNull())
    minutes = trips.select("feed", "route", "Date", "minute").repartition("feed", "route", "Date").groupBy(
        "feed", "route", "Date", "minute").agg(
        _count().alias("n"))
    day = Window.partitionBy("feed", "route", "Date").orderBy("minute")
    gaps = minutes.withColumn("gap", F.col("minute") - F.lag("minute").over(day))
    # The first departure of a day has none before it.
    agg = gaps.groupBy("feed", "route").agg(
        F.sum(F.col("n") - F.when(F.col("gap").isNull(), 1).otherwise(0)).alias("headways"),
        F.coalesce(F.sum("gap"), F.lit(0)).alias("_sum"), F.coalesce(F.max("gap"), F.lit(0)).alias("max_headway"),
        F.sum(F.col("gap").cast("long") * F.col("gap")).alias("_squares"))
    return agg.where("headways > 0").select(
        "feed", "route", "headways", (F.col("_sum") / F.col("headways")).alias("avg_headway"), "max_headway",
        F.when(F.col("_sum") > 0, F.col("_squares") / (2 * F.col("_sum"))).alias("expected_wait"))


def delay_value_counts(raw: DataFrame, key: str) -> DataFrame:
    """Trips per (feed, key, Delay) over trips with non-null key and Delay."""
    trips = typed_trips(raw).where(F.col(key).isNotNull() & F.col("Delay").isNotNull())
    return trips.groupBy("feed", key, "Delay").agg(_count().alias("c"))


def exact_delay_percentiles(raw: DataFrame) -> DataFrame:
    """Nearest-rank median, 90th and 99th percentile of delay per route.

    Works on the per-value counts of each route (a few dozen distinct delay
    values), so a route holding a third of all trips never sorts its trips:
    a running count over its distinct values gives every rank.
    """
    counts = delay_value_counts(raw, "route")
    w = Window.partitionBy("feed", "route")
    ranked = counts.withColumns({
        "cum": F.sum("c").over(w.orderBy("Delay").rowsBetween(Window.unboundedPreceding, 0)),
        "n": F.sum("c").over(w),
    })

    def at(q: float) -> Column:
        return F.min(F.when(F.col("cum") >= F.ceil(F.col("n") * q), F.col("Delay")))

    return ranked.groupBy("feed", "route").agg(
        F.max("n").alias("n"), at(0.5).alias("p50"), at(0.9).alias("p90"),
        at(0.99).alias("p99"))


def station_delay_hotspots(raw: DataFrame, k: int = 10, min_trips: int = 50) -> DataFrame:
    """The k busy departure stations of each feed with the highest mean delay."""
    trips = typed_trips(raw).where(F.col("departure_station").isNotNull()
                                   & F.col("Delay").isNotNull())
    agg = (trips.groupBy("feed", F.col("departure_station").alias("station"))
           .agg(_count().alias("trips"), F.avg("Delay").alias("avg_delay"))
           .where(F.col("trips") >= min_trips))
    top = _top_k(agg, ["feed"], [F.col("avg_delay").desc(), F.col("station").asc()], k)
    return top.select("feed", F.col("rank").cast("int"), "station", "trips", "avg_delay")


def journey_time_histogram(raw: DataFrame) -> DataFrame:
    """Trips per mode in 15-minute buckets of journey time."""
    trips = with_clocks(typed_trips(raw)).where(F.col("_elapsed").isNotNull())
    bucket = (F.floor(F.col("_elapsed") / 15) * 15).cast("int")
    return trips.groupBy("feed", "mode", bucket.alias("bucket")).agg(_count().alias("trips"))


def delay_histogram(raw: DataFrame) -> DataFrame:
    """Trips per delay minute of each feed, with the cumulative share."""
    trips = typed_trips(raw).where(F.col("Delay").isNotNull())
    agg = trips.groupBy("feed", F.col("Delay").alias("delay")).agg(_count().alias("trips"))
    w = Window.partitionBy("feed")
    running = F.sum("trips").over(w.orderBy("delay").rowsBetween(Window.unboundedPreceding, 0))
    return agg.withColumn("cumulative_share", running / F.sum("trips").over(w))


def delay_by_weekday(raw: DataFrame) -> DataFrame:
    """Mean delay and trips by weekday (1 Monday to 7 Sunday) and mode."""
    trips = typed_trips(raw).where(F.col("Date").isNotNull() & F.col("Delay").isNotNull())
    return trips.groupBy("feed", "mode", (F.weekday("Date") + 1).alias("weekday")).agg(
        _count().alias("trips"), F.avg("Delay").alias("avg_delay"))


def congestion_rollup(raw: DataFrame) -> DataFrame:
    """Passenger totals by feed, mode and route with every subtotal and a grand total.

    The finest cells are aggregated first; the rollup then runs over those
    cells, so its expansion multiplies cells, not trips.
    """
    trips = typed_trips(raw).where(F.col("mode").isNotNull() & F.col("route").isNotNull())
    cells = trips.groupBy("feed", "mode", "route").agg(
        _count().alias("t"), F.coalesce(F.sum("Passengers"), F.lit(0)).alias("p"))
    rolled = cells.rollup("feed", "mode", "route").agg(
        F.sum("t").alias("trips"), F.sum("p").cast("bigint").alias("passengers"),
        F.grouping_id().alias("_gid"))
    level = (F.when(F.col("_gid") == 0, 0).when(F.col("_gid") == 1, 1)
             .when(F.col("_gid") == 3, 2).otherwise(3))
    return rolled.select(level.cast("int").alias("level"), "feed", "mode", "route",
                         F.col("trips").cast("bigint").alias("trips"), "passengers")


def feed_month_kpis(raw: DataFrame) -> DataFrame:
    """Per (feed, month): trips, passengers, mean delay and share of long delays."""
    trips = typed_trips(raw).where(F.col("Date").isNotNull())
    agg = trips.groupBy("feed", _month(F.col("Date")).alias("month")).agg(
        _count().alias("trips"),
        F.coalesce(F.sum("Passengers"), F.lit(0)).cast("bigint").alias("passengers"),
        F.avg("Delay").alias("avg_delay"),
        F.count(F.when(F.col("Delay") > LONG_DELAY_MINUTES, 1)).alias("_long"),
        F.count("Delay").alias("_known"))
    return agg.select("feed", "month", "trips", "passengers", "avg_delay",
                      F.when(F.col("_known") > 0, F.col("_long") / F.col("_known"))
                      .alias("long_delay_share"))


def delay_anomaly_days(raw: DataFrame, threshold: float = 3.0) -> DataFrame:
    """Route-days whose mean delay lies more than three deviations above the route's mean."""
    daily = daily_route_delay(raw).where(F.col("avg_delay").isNotNull())
    stats = daily.groupBy("feed", "route").agg(
        F.avg("avg_delay").alias("mean_delay"), F.stddev_pop("avg_delay").alias("std_delay"))
    joined = daily.join(stats, ["feed", "route"])
    flagged = joined.where((F.col("std_delay") > 0) & (
        F.col("avg_delay") > F.col("mean_delay") + threshold * F.col("std_delay")))
    return flagged.select("feed", "route", "day", "avg_delay", "mean_delay", "std_delay",
                          ((F.col("avg_delay") - F.col("mean_delay")) / F.col("std_delay"))
                          .alias("z"))


def upsert_feed_month_kpis(spark, table_root: str, raw: DataFrame) -> DataFrame:
    """Upsert the KPIs of ``raw`` into the KPI table keyed by (feed, month)."""
    return tables.upsert(spark, table_root, feed_month_kpis(raw), ["feed", "month"], group_by=["month"])
