"""Batch periods: their days, bad-weather days and synthetic trip batches.

A batch period covers ``start_date`` (included) to ``end_date`` (excluded);
a period whose end is on or before its start is empty. Every random choice
here is a hash of the seed and the row's own key (feed, batch, day, line),
never of a row position or partition, so the same seed gives the same rows
however the data is split across tasks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions.casting import RAW_COLUMNS
from transitlake.functions import clock

# Original generator settings: lines per service day, bad-weather days per
# period, the transport modes in draw order, and the route and station pools.
LINES_PER_DAY = 32
WEATHER_DAYS = 5
MODES = ["Bus", "Train", "Tram", "Metro"]
ROUTES = 10
STATIONS = 20
# Draw ranges (inclusive) and rates of the anomalies the generator injects.
DEPARTURE_HOURS = (5, 22)
RIDE_MINUTES = (10, 120)
SHORT_RIDE_MINUTES = (1, 5)
DELAY_MINUTES = (0, 15)
PASSENGERS = (1, 100)
WEATHER_EXTRA_DELAY = (10, 60)
NIGHT_BUS_HOUR = 3
NIGHT_BUS_RATE = 0.05
SHORT_RIDE_RATE = 0.05
WEATHER_REROUTE_RATE = 0.10

DEFAULT_SEED = 42


def period_days(periods: DataFrame) -> DataFrame:
    """One row per (feed, batch, day) with start_date <= day < end_date."""
    live = periods.where(F.col("end_date") > F.col("start_date"))
    days = F.sequence(F.col("start_date"), F.date_sub(F.col("end_date"), 1),
                      F.expr("INTERVAL 1 DAY"))
    return live.select("feed", "batch", F.explode(days).alias("day"))


def uniform(seed: int, tag: str, *key: Column) -> Column:
    """A draw in [0, 1) from the seed, a per-purpose tag and the row's key."""
    h = F.xxhash64(F.lit(seed), F.lit(tag), *key)
    return F.pmod(h, F.lit(1 << 53)) / float(1 << 53)


def whole_draw(u: Column, low: int, high: int) -> Column:
    """A whole number uniform in [low, high] from a draw in [0, 1)."""
    return (F.floor(u * (high - low + 1)) + low).cast("int")


def sample_weather_days(periods: DataFrame, seed: int = DEFAULT_SEED,
                        days_per_period: int = WEATHER_DAYS) -> DataFrame:
    """Exactly min(5, days) distinct days per non-empty period, uniformly at random.

    Each day of a period gets an independent hashed draw; the days with the
    smallest draws form a uniform random subset. The window sorts one
    period's days, a month at most for the configured periods.
    """
    days = period_days(periods)
    u = uniform(seed, "weather", F.col("feed"), F.col("batch"), F.col("day"))
    order = Window.partitionBy("feed", "batch").orderBy("_u", "day")
    return (days.withColumn("_u", u).withColumn("_r", F.row_number().over(order))
            .where(F.col("_r") <= days_per_period).select("feed", "batch", "day"))


SLOT_KEY = ["feed", "batch", "day", "line"]


def _draw(seed: int, tag: str) -> Column:
    return uniform(seed, tag, *[F.col(c) for c in SLOT_KEY])


def trip_slots(periods: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """32 numbered line slots per day of every non-empty period.

    Each slot carries ``bad_weather``: whether its day is one of the period's
    sampled bad-weather days. The day list is joined to the sampled days on
    (feed, batch, day), then every day row is exploded into its slots inside
    the task, so no shuffle grows with the slot count.
    """
    weather = sample_weather_days(periods, seed).withColumn("_bad", F.lit(True))
    return (period_days(periods)
            .join(weather, ["feed", "batch", "day"], "left")
            .select("feed", "batch", "day",
                    F.explode(F.sequence(F.lit(0), F.lit(LINES_PER_DAY - 1))).alias("line"),
                    F.coalesce("_bad", F.lit(False)).alias("bad_weather")))


def draw_trip_attributes(slots: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Independent uniform draws per slot, bounds included, before any anomaly.

    Mode from the four modes, route 1-10, two stations 1-20, departure hour
    5-22 and minute 0-59, ride 10-120 minutes, delay 0-15 minutes and
    passengers 1-100.
    """
    mode = F.element_at(F.array(*[F.lit(m) for m in MODES]),
                        whole_draw(_draw(seed, "mode"), 1, len(MODES)))
    return slots.withColumns({
        "TransportType": mode,
        "route": whole_draw(_draw(seed, "route"), 1, ROUTES),
        "hour": whole_draw(_draw(seed, "hour"), *DEPARTURE_HOURS),
        "minute": whole_draw(_draw(seed, "minute"), 0, 59),
        "ride": whole_draw(_draw(seed, "ride"), *RIDE_MINUTES),
        "Delay": whole_draw(_draw(seed, "delay"), *DELAY_MINUTES),
        "Passengers": whole_draw(_draw(seed, "passengers"), *PASSENGERS),
        "from_station": whole_draw(_draw(seed, "from"), 1, STATIONS),
        "to_station": whole_draw(_draw(seed, "to"), 1, STATIONS),
    })


def inject_night_buses(trips: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A bus slot leaves in hour 3 with chance 5%; other modes keep their hour."""
    night = (F.col("TransportType") == "Bus") & (_draw(seed, "night") < NIGHT_BUS_RATE)
    return trips.withColumn("hour", F.when(night, F.lit(NIGHT_BUS_HOUR)).otherwise(F.col("hour")))


def inject_short_trips(trips: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A slot's ride lasts 1 to 5 minutes with chance 5%."""
    short = whole_draw(_draw(seed, "short_ride"), *SHORT_RIDE_MINUTES)
    return trips.withColumn("ride", F.when(_draw(seed, "short") < SHORT_RIDE_RATE, short)
                            .otherwise(F.col("ride")))


def inject_weather_delay(trips: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Every slot on a bad-weather day adds 10 to 60 minutes to its delay."""
    extra = whole_draw(_draw(seed, "extra"), *WEATHER_EXTRA_DELAY)
    return trips.withColumn("Delay", F.col("Delay") + F.when(F.col("bad_weather"), extra)
                            .otherwise(F.lit(0)))


def inject_reroutes(trips: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """A bad-weather slot redraws its route with chance 10%; the redraw may repeat it."""
    rerouted = whole_draw(_draw(seed, "reroute_route"), 1, ROUTES)
    hit = F.col("bad_weather") & (_draw(seed, "reroute") < WEATHER_REROUTE_RATE)
    return trips.withColumn("route", F.when(hit, rerouted).otherwise(F.col("route")))


def add_clock_minutes(hour: Column, minute: Column, *minutes: Column) -> Column:
    """``HH:mm`` of a clock plus whole minutes; minutes carry into an hour not wrapped at 24."""
    total = hour * 60 + minute
    for m in minutes:
        total = total + m
    return clock.format_clock(F.floor(total / 60).cast("int"), F.pmod(total, F.lit(60)))


def generate_trips(periods: DataFrame, seed: int = DEFAULT_SEED) -> DataFrame:
    """Synthetic raw lines: 32 per day of every non-empty period, all values as text.

    Per line, uniform draws pick mode, route, both stations, departure,
    ride, delay and passengers; a bus leaves at 03:xx with chance 5%, a ride
    lasts 1 to 5 minutes with chance 5%, and on the period's bad-weather
    days a line adds 10 to 60 minutes of delay and redraws its route with
    chance 10%. The arrival is departure plus ride plus delay, with minutes
    carried into an hour that is not wrapped at midnight.
    """
    drawn = draw_trip_attributes(trip_slots(periods, seed), seed)
    for step in (inject_reroutes, inject_night_buses, inject_short_trips, inject_weather_delay):
        drawn = step(drawn, seed)
    lines = drawn.select(
        "feed", "batch",
        F.date_format("day", "yyyy-MM-dd").alias("Date"),
        "TransportType",
        F.concat(F.lit("Route_"), F.col("route")).alias("Route"),
        clock.format_clock(F.col("hour"), F.col("minute")).alias("DepartureTime"),
        add_clock_minutes(F.col("hour"), F.col("minute"), F.col("ride"),
                          F.col("Delay")).alias("ArrivalTime"),
        "Passengers",
        F.concat(F.lit("Station_"), F.col("from_station")).alias("DepartureStation"),
        F.concat(F.lit("Station_"), F.col("to_station")).alias("ArrivalStation"),
        "Delay")
    return lines.select("feed", "batch", *[F.col(c).cast("string").alias(c)
                                           for c in RAW_COLUMNS])
