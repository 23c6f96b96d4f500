"""Line-level operators: distinct trips, labels, validation and data quality.

A *trip* is a distinct combination of the feed and the nine raw values,
compared as exact text with null equal to null. Re-delivered copies of a
batch and lines repeated inside a file collapse into one trip; most reports
count trips, the enrichment itself counts lines.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from transitlake.functions import clock
from transitlake.functions.casting import RAW_COLUMNS, cast_trips
from transitlake.functions.labels import clean_label
from transitlake.operators.enrich import with_clocks
from transitlake.sources import tables

TRIP_KEY = ["feed", *RAW_COLUMNS]


# What a table says of itself in the metadata of its column ``lines``.
TRIPS = "trips"
DISTINCT, TYPED = "distinct", "typed"


def mark(trips: DataFrame, state: str) -> DataFrame:
    """Note in a trips table that its trips are distinct, or typed as in the trip history as well."""
    return trips.withMetadata("lines", {TRIPS: state})


def _state(table: DataFrame) -> str | None:
    return next((f.metadata.get(TRIPS) for f in table.schema.fields if f.name == "lines"), None)


def distinct_trips(raw: DataFrame) -> DataFrame:
    """One row per trip with ``first_batch`` (smallest batch name) and ``lines``.

    Lines are dealt out by their whole text before they are grouped. Few of them
    repeat, so grouping them once more before the shuffle would fill the memory
    of every task, and spill it, without making fewer rows.
    The table that ``write_distinct_trips`` keeps is marked as distinct and
    passes as it is, so reports can start from it in place of the raw lines.
    """
    if _state(raw) == DISTINCT:
        return raw
    return raw.repartition(*TRIP_KEY).groupBy(*TRIP_KEY).agg(
        F.min("batch").alias("first_batch"), F.count(F.lit(1)).alias("lines"))


def write_distinct_trips(raw: DataFrame, path: str) -> DataFrame:
    """Write the distinct trips once to a new Parquet table and return that table."""
    mark(distinct_trips(raw), DISTINCT).write.parquet(path)
    return mark(raw.sparkSession.read.parquet(path), DISTINCT)


def typed_trips(raw: DataFrame) -> DataFrame:
    """Distinct trips with typed values and clean labels.

    Adds ``mode``, ``route``, ``departure_station`` and ``arrival_station``
    (clean labels) beside the typed Date, Passengers and Delay. The trip history
    has them already; its clocks are written out again from their minutes.
    """
    if _state(raw) == TYPED:
        def clock_text(minute: Column) -> Column:
            return clock.format_clock(F.floor(minute / 60).cast("int"), F.pmod(minute, F.lit(60)))

        return raw.select(
            "feed", F.col("day").alias("Date"), F.col("passengers").alias("Passengers"), F.col("delay").alias("Delay"), "mode",
            "route", F.col("from_station").alias("departure_station"), F.col("to_station").alias("arrival_station"),
            clock_text(F.col("departure_minute")).alias("DepartureTime"),
            clock_text(F.col("departure_minute") + F.col("elapsed_minutes")).alias("ArrivalTime"), "first_batch", "lines")
    return with_clean_labels(cast_trips(distinct_trips(raw)))


def with_clean_labels(df: DataFrame) -> DataFrame:
    """Add the four clean label columns."""
    return df.withColumns({
        "mode": clean_label(F.col("TransportType")),
        "route": clean_label(F.col("Route")),
        "departure_station": clean_label(F.col("DepartureStation")),
        "arrival_station": clean_label(F.col("ArrivalStation")),
    })


def clean_trip_labels(raw: DataFrame) -> DataFrame:
    """Canonical labels of mode, route and both stations for every line."""
    return with_clean_labels(raw).select(
        "feed", "batch", "mode", "route", "departure_station", "arrival_station")


def error_list(df: DataFrame) -> Column:
    """Names of the failing fields of a typed line, in raw column order.

    Expects the typed columns plus ``_ah, _am`` from the clock parse.
    """
    checks = [
        ("Date", F.col("Date").isNull()),
        ("TransportType", F.col("TransportType").isNull()),
        ("Route", F.col("Route").isNull()),
        ("DepartureTime", clock.departure_minute(F.col("DepartureTime")).isNull()),
        ("ArrivalTime", F.col("_ah").isNull()),
        ("Passengers", F.col("Passengers").isNull()),
        ("Delay", F.col("Delay").isNull()),
    ]
    return F.array_compact(F.array(*[F.when(bad, F.lit(name)) for name, bad in checks]))


def validate_trips(raw: DataFrame) -> DataFrame:
    """Every line typed, with the list of its failing fields (empty when valid)."""
    typed = clock.with_clock(cast_trips(raw), "ArrivalTime", "_a")
    return typed.select("feed", "batch", *RAW_COLUMNS, error_list(typed).alias("errors"))


VALID = "valid"
QUARANTINED = "quarantined"

# Raw text kept beside the typed value of each field that typing can reject.
RAW_TEXT_COLUMNS = {"Date": "raw_date", "Passengers": "raw_passengers", "Delay": "raw_delay"}


def quarantine_lines(raw: DataFrame, root: str) -> tuple[DataFrame, DataFrame]:
    """Validate every line and file it as typed trip or quarantined line.

    One pass over ``raw`` writes the keyed table at ``root``, whose few groups of
    batches take far fewer files than a folder for each batch. Its rows of
    ``status`` valid are the typed trips; the quarantined ones keep their errors
    and the raw text of the typed fields, so they can be corrected and fed again.
    The write replaces whole batches: a corrected batch leaves none of its old
    lines behind, and other batches stay as they were.

    Returns ``(lines, counts)`` read back from the table: every line with its
    errors, and per (feed, batch) the number of valid and quarantined lines.
    """
    typed = clock.with_clock(cast_trips(raw.withColumns(
        {text: F.col(c) for c, text in RAW_TEXT_COLUMNS.items()})), "ArrivalTime", "_a")
    errors = error_list(typed)
    checked = typed.select(
        "feed", "batch", *RAW_COLUMNS, errors.alias("errors"), *RAW_TEXT_COLUMNS.values(),
        F.when(F.size(errors) == 0, F.lit(VALID)).otherwise(F.lit(QUARANTINED)).alias("status"))
    table = tables.upsert(raw.sparkSession, root, checked, ["feed", "batch"])
    lines = table.select("feed", "batch", *RAW_COLUMNS, "errors")
    counts = table.groupBy("feed", "batch").agg(
        F.count(F.when(F.col("status") == VALID, 1)).alias("valid_lines"),
        F.count(F.when(F.col("status") == QUARANTINED, 1)).alias("quarantined_lines"))
    return lines, counts


def data_quality_report(raw: DataFrame) -> DataFrame:
    """Per batch file: lines, valid lines, failures per field and repeated lines.

    Lines are first grouped by their exact text within the batch (identical
    lines fail identically), so the checks run once per distinct line and the
    distinct-line count falls out of the same aggregation.
    """
    per_line = raw.groupBy("feed", "batch", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))
    typed = clock.with_clock(cast_trips(per_line), "ArrivalTime", "_a")
    checked = typed.select("feed", "batch", "n", error_list(typed).alias("errors"))

    def failing(name: str) -> Column:
        return F.sum(F.when(F.array_contains("errors", name), F.col("n")).otherwise(0))

    return checked.groupBy("feed", "batch").agg(
        F.sum("n").alias("lines"),
        F.sum(F.when(F.size("errors") == 0, F.col("n")).otherwise(0)).alias("valid_lines"),
        failing("Date").alias("bad_date"),
        failing("TransportType").alias("bad_mode"),
        failing("Route").alias("bad_route"),
        failing("DepartureTime").alias("bad_departure"),
        failing("ArrivalTime").alias("bad_arrival"),
        failing("Passengers").alias("bad_passengers"),
        failing("Delay").alias("bad_delay"),
        (F.sum("n") - F.count(F.lit(1))).alias("repeated_lines"),
    )


def _line_hash(seed: str) -> Column:
    """64-bit hash of the nine raw values and their null flags."""
    parts: list[Column] = [F.lit(seed)]
    for c in RAW_COLUMNS:
        parts += [F.col(c), F.col(c).isNull()]
    return F.xxhash64(*parts)


def _line_counts(raw: DataFrame) -> DataFrame:
    """Repeats ``n`` of each distinct line within its (feed, batch)."""
    return raw.groupBy("feed", "batch", *RAW_COLUMNS).agg(F.count(F.lit(1)).alias("n"))


def duplicate_file_detection(raw: DataFrame) -> DataFrame:
    """Batches of a feed holding exactly the same lines as a smaller-named batch.

    Each batch gets a fingerprint that does not depend on the order of its
    lines: their number, and the sums of both halves of two 64-bit hashes of
    each line, which fit a long for up to two billion lines. This takes one row
    per batch through the shuffle. Only batches that share a fingerprint are
    then compared line by line with the smallest-named one, so a hash
    collision can never report a false copy.
    """
    hashed = raw.select("feed", "batch", _line_hash("a").alias("a"), _line_hash("b").alias("b"))
    halves = [half for h in ("a", "b") for half in (F.shiftrightunsigned(h, 32), F.col(h).bitwiseAND(F.lit(0xFFFFFFFF)))]
    prints = hashed.groupBy("feed", "batch").agg(
        *[F.sum(half).alias(f"print_{n}") for n, half in enumerate(halves)], F.count(F.lit(1)).alias("lines"))
    sig = [c for c in prints.columns if c != "batch"]
    firsts = prints.groupBy(*sig).agg(F.min("batch").alias("duplicate_of"))
    candidates = prints.join(firsts, sig).where(F.col("batch") != F.col("duplicate_of")).select(
        "feed", "batch", "duplicate_of", "lines")
    originals = candidates.select("feed", F.col("duplicate_of").alias("batch")).distinct()
    mine = _line_counts(raw.join(candidates.select("feed", "batch"), ["feed", "batch"], "left_semi")).join(
        candidates, ["feed", "batch"])
    theirs = _line_counts(raw.join(originals, ["feed", "batch"], "left_semi"))
    theirs = theirs.select(*[F.col(c).alias(f"_{c}") for c in theirs.columns])
    on = [F.col("feed") == F.col("_feed"), F.col("duplicate_of") == F.col("_batch"), F.col("n") == F.col("_n")]
    on += [F.col(c).eqNullSafe(F.col(f"_{c}")) for c in RAW_COLUMNS]
    # As many lines on both sides, and each of these found as often there: nothing else can be there.
    return (mine.join(theirs, on, "left").groupBy("feed", "batch", "duplicate_of", "lines")
            .agg(F.count(F.lit(1)).alias("distinct_lines"), F.count("_n").alias("matched"))
            .where(F.col("matched") == F.col("distinct_lines"))
            .select("feed", "batch", "duplicate_of", "lines"))


def feed_overview(raw: DataFrame) -> DataFrame:
    """One row per feed: batches, lines, trips, date range, routes and stations.

    Each trip gives a row for itself, its route and its two stations, which are
    summed per name, so that the trips are made distinct only once.
    """
    per_batch = raw.groupBy("feed", "batch").agg(F.count(F.lit(1)).alias("n"))
    volume = per_batch.groupBy("feed").agg(
        F.count(F.lit(1)).alias("batches"), F.sum("n").alias("lines"))
    named = typed_trips(raw).select("feed", "Date", F.inline(F.array(*[
        F.struct(F.lit(kind).alias("kind"), name.alias("name")) for kind, name in (
            ("trip", F.lit("")), ("route", F.col("route")), ("station", F.col("departure_station")),
            ("station", F.col("arrival_station")))])))
    names = named.where(F.col("name").isNotNull()).groupBy("feed", "kind", "name").agg(
        F.count(F.lit(1)).alias("n"), F.min("Date").alias("first_date"), F.max("Date").alias("last_date"))
    content = names.groupBy("feed").agg(
        F.sum(F.when(F.col("kind") == "trip", F.col("n"))).alias("trips"), F.min("first_date").alias("first_date"),
        F.max("last_date").alias("last_date"), F.count(F.when(F.col("kind") == "route", 1)).alias("routes"),
        F.count(F.when(F.col("kind") == "station", 1)).alias("stations"))
    return volume.join(content, "feed").select(
        "feed", "batches", "lines", "trips", "first_date", "last_date", "routes", "stations")


def late_trip_rows(raw: DataFrame, periods: DataFrame) -> DataFrame:
    """Lines dated before their batch period or on/after its end, with the gap in days."""
    typed = cast_trips(raw).select("feed", "batch", "Date").where(F.col("Date").isNotNull())
    joined = typed.join(periods.select("feed", "batch", "start_date", "end_date"),
                        ["feed", "batch"])
    direction = (F.when(F.col("Date") < F.col("start_date"), F.lit("before"))
                 .when(F.col("Date") >= F.col("end_date"), F.lit("after")))
    days = (F.when(F.col("Date") < F.col("start_date"), F.datediff("start_date", "Date"))
            .otherwise(F.datediff("Date", "end_date") + 1))
    return (joined.withColumn("direction", direction).where(F.col("direction").isNotNull())
            .select("feed", "batch", "Date", "start_date", "end_date", "direction",
                    days.cast("int").alias("days")))


def late_batch_report(raw: DataFrame, periods: DataFrame) -> DataFrame:
    """Batches with lines dated outside their period: how many, on which side and how far.

    Lines are counted per date before they meet the periods. Batches without a
    period are left out; ``late_batches`` is the feed's number of listed batches.
    """
    per_day = cast_trips(raw).groupBy("feed", "batch", "Date").agg(F.count(F.lit(1)).alias("n"))
    known = periods.select("feed", "batch", "start_date", "end_date").distinct()
    before = F.col("Date") < F.col("start_date")
    after = ~before & (F.col("Date") >= F.col("end_date"))

    def lines(side: Column) -> Column:
        return F.coalesce(F.sum(F.when(side, F.col("n"))), F.lit(0))

    outside = F.when(before | after, F.col("Date"))
    found = per_day.join(known, ["feed", "batch"]).groupBy("feed", "batch").agg(
        F.sum("n").alias("lines"), lines(before | after).alias("outside_lines"),
        lines(before).alias("before_lines"), lines(after).alias("after_lines"),
        F.min(outside).alias("first_date"), F.max(outside).alias("last_date"))
    return found.where("outside_lines > 0").withColumn(
        "late_batches", F.count(F.lit(1)).over(Window.partitionBy("feed")))


def period_coverage(raw: DataFrame, periods: DataFrame) -> DataFrame:
    """Per non-empty batch period: days, days with trips, missing days, lines in and out."""
    per_day = (cast_trips(raw).groupBy("feed", "batch", "Date")
               .agg(F.count(F.lit(1)).alias("n")))
    live = periods.where(F.col("end_date") > F.col("start_date")).select(
        "feed", "batch", "start_date", "end_date")
    joined = live.join(per_day, ["feed", "batch"], "left")
    inside = (F.col("Date") >= F.col("start_date")) & (F.col("Date") < F.col("end_date"))
    agg = joined.groupBy("feed", "batch", "start_date", "end_date").agg(
        F.count(F.when(inside, 1)).alias("days_with_trips"),
        F.sum(F.when(inside, F.col("n")).otherwise(0)).alias("lines_in_period"),
        F.coalesce(F.sum(F.when(~F.coalesce(inside, F.lit(False)), F.col("n"))), F.lit(0))
        .alias("lines_outside"),
    )
    days = F.datediff("end_date", "start_date")
    return agg.select(
        "feed", "batch", days.cast("int").alias("days"),
        F.col("days_with_trips").cast("int").alias("days_with_trips"),
        (days - F.col("days_with_trips")).cast("int").alias("missing_days"),
        F.col("lines_in_period").cast("bigint").alias("lines_in_period"),
        F.col("lines_outside").cast("bigint").alias("lines_outside"))


def night_departures(raw: DataFrame) -> DataFrame:
    """Trips with a valid departure per (feed, mode), and those leaving before 05:00."""
    trips = typed_trips(raw).withColumn("hour", clock.departure_hour(F.col("DepartureTime")))
    agg = trips.where(F.col("hour").isNotNull()).groupBy("feed", "mode").agg(
        F.count(F.lit(1)).alias("trips"), F.count(F.when(F.col("hour") < 5, 1)).alias("night_trips"))
    return agg.withColumn("night_share", F.col("night_trips") / F.col("trips"))


def short_turnarounds(raw: DataFrame) -> DataFrame:
    """Trips whose ride (journey minus recorded delay) lasts five minutes or less."""
    trips = with_clocks(cast_trips(distinct_trips(raw)))
    ride = (F.col("_elapsed") - F.col("Delay")).cast("int")
    return (trips.withColumn("ride_minutes", ride)
            .where(F.col("ride_minutes") <= 5)
            .select("feed", "first_batch", "DepartureTime", "ArrivalTime", "Delay",
                    "ride_minutes"))


def circular_trips(raw: DataFrame) -> DataFrame:
    """Trips ending where they started, per (feed, clean station label)."""
    trips = with_clean_labels(distinct_trips(raw))
    return (trips.where(F.col("departure_station").isNotNull()
                        & (F.col("departure_station") == F.col("arrival_station")))
            .groupBy("feed", F.col("departure_station").alias("station"))
            .agg(F.count(F.lit(1)).alias("trips")))


def arrivals_after_midnight(raw: DataFrame) -> DataFrame:
    """Per batch: parsable arrivals, those past midnight and those with minute > 59."""
    arr = clock.with_clock(raw.select("feed", "batch", "ArrivalTime"), "ArrivalTime", "_a")
    return (arr.where(F.col("_ah").isNotNull()).groupBy("feed", "batch").agg(
        F.count(F.lit(1)).alias("arrivals"),
        F.count(F.when(clock.minutes_of(F.col("_ah"), F.col("_am")) >= clock.MINUTES_PER_DAY, 1))
        .alias("past_midnight"),
        F.count(F.when(F.col("_am") > 59, 1)).alias("minute_overflow")))
