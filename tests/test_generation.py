"""Synthetic trips and weather-day samples keep their stated shape and rates.

Checked over the periods of the 0.01 sample: exact line and sample counts,
value ranges, the 5% night-bus and short-ride rates within one point, the
arrival arithmetic, and the same output for the same seed whatever the
partitioning of the periods.
"""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from transitlake.operators import periods
from transitlake.session import load_table


@pytest.fixture(scope="module")
def period_table(spark, data_dir):
    return load_table(spark, os.path.join(data_dir, "sf0.01"), "batch_periods")


@pytest.fixture(scope="module")
def generated(period_table):
    return periods.generate_trips(period_table, seed=5).cache()


def test_weather_days_exact_size_inside_period(period_table):
    days = periods.period_days(period_table)
    sample = periods.sample_weather_days(period_table, seed=5)
    sizes = days.groupBy("feed", "batch").agg(F.count(F.lit(1)).alias("days"))
    picked = sample.groupBy("feed", "batch").agg(
        F.count(F.lit(1)).alias("picked"), F.countDistinct("day").alias("distinct"))
    bad = (sizes.join(picked, ["feed", "batch"], "left")
           .where((F.coalesce("picked", F.lit(0)) != F.least("days", F.lit(5)))
                  | (F.col("picked") != F.col("distinct"))))
    assert bad.isEmpty()
    assert sample.join(days, ["feed", "batch", "day"], "left_anti").isEmpty()
    again = periods.sample_weather_days(period_table.repartition(7), seed=5)
    assert sorted(again.collect()) == sorted(sample.collect())


def test_thirty_two_lines_per_period_day(generated, period_table):
    days = periods.period_days(period_table).select(
        "feed", "batch", F.date_format("day", "yyyy-MM-dd").alias("Date"))
    per_day = generated.groupBy("feed", "batch", "Date").agg(F.count(F.lit(1)).alias("n"))
    assert per_day.where(F.col("n") != 32).isEmpty()
    assert per_day.select("feed", "batch", "Date").exceptAll(days).isEmpty()
    assert days.exceptAll(per_day.select("feed", "batch", "Date")).isEmpty()


def test_values_ranges_rates_and_arrival(generated, period_table):
    weather = periods.sample_weather_days(period_table, seed=5).select(
        "feed", "batch", F.date_format("day", "yyyy-MM-dd").alias("Date"),
        F.lit(True).alias("bad"))
    g = generated.join(weather, ["feed", "batch", "Date"], "left").withColumn(
        "bad", F.coalesce("bad", F.lit(False)))
    h = F.split_part("DepartureTime", F.lit(":"), F.lit(1)).cast("int")
    m = F.split_part("DepartureTime", F.lit(":"), F.lit(2)).cast("int")
    ah = F.split_part("ArrivalTime", F.lit(":"), F.lit(1)).cast("int")
    am = F.split_part("ArrivalTime", F.lit(":"), F.lit(2)).cast("int")
    delay = F.col("Delay").cast("int")
    ride = ah * 60 + am - h * 60 - m - delay
    route = F.regexp_extract("Route", r"^Route_([0-9]+)$", 1).cast("int")
    stations = [F.regexp_extract(c, r"^Station_([0-9]+)$", 1).cast("int")
                for c in ("DepartureStation", "ArrivalStation")]
    wrong = (~F.col("TransportType").isin(*periods.MODES)
             | ~route.between(1, 10) | ~stations[0].between(1, 20) | ~stations[1].between(1, 20)
             | ~(h.between(5, 22) | ((h == 3) & (F.col("TransportType") == "Bus")))
             | ~m.between(0, 59) | ~F.col("Passengers").cast("int").between(1, 100)
             | ~F.when(F.col("bad"), delay.between(10, 75)).otherwise(delay.between(0, 15))
             | ~(ride.between(1, 5) | ride.between(10, 120))
             | ~F.col("DepartureTime").rlike(r"^[0-9]{2}:[0-9]{2}$")
             | ~F.col("ArrivalTime").rlike(r"^[0-9]{2,}:[0-9]{2}$"))
    assert g.where(wrong).isEmpty()
    rates = g.agg(
        F.count(F.lit(1)).alias("n"),
        F.avg(F.when(F.col("TransportType") == "Bus", (h == 3).cast("int"))).alias("night"),
        F.avg(ride.between(1, 5).cast("int")).alias("short")).first()
    assert rates["n"] >= 10000
    assert abs(rates["night"] - 0.05) <= 0.01
    assert abs(rates["short"] - 0.05) <= 0.01


def test_same_seed_same_lines_whatever_the_partitioning(generated, period_table):
    again = periods.generate_trips(period_table.repartition(5), seed=5)
    assert generated.exceptAll(again).isEmpty() and again.exceptAll(generated).isEmpty()
    other = periods.generate_trips(period_table, seed=6)
    assert not generated.exceptAll(other).isEmpty()


@pytest.fixture(scope="module")
def drawn(period_table):
    return periods.draw_trip_attributes(periods.trip_slots(period_table, seed=5), seed=5).cache()


def test_slots_carry_the_sampled_weather_days(drawn, period_table):
    weather = periods.sample_weather_days(period_table, seed=5)
    per_day = drawn.groupBy("feed", "batch", "day").agg(
        F.count(F.lit(1)).alias("n"), F.countDistinct("line").alias("lines"),
        F.min("bad_weather").alias("lo"), F.max("bad_weather").alias("hi"))
    assert per_day.where((F.col("n") != 32) | (F.col("lines") != 32)
                         | (F.col("lo") != F.col("hi"))).isEmpty()
    bad = per_day.where("hi").select("feed", "batch", "day")
    assert bad.exceptAll(weather).isEmpty() and weather.exceptAll(bad).isEmpty()


def test_each_injection_changes_only_its_own_slots(drawn):
    keep = [*periods.SLOT_KEY, "TransportType", "bad_weather"]
    before = drawn.select(*keep, "hour", "ride", "Delay", "route")
    night = periods.inject_night_buses(drawn, seed=5).select(*keep, F.col("hour").alias("after"))
    j = before.join(night, keep)
    assert j.where((F.col("after") != F.col("hour"))
                   & ((F.col("TransportType") != "Bus") | (F.col("after") != 3))).isEmpty()
    bus = j.where(F.col("TransportType") == "Bus").agg(F.avg((F.col("after") == 3).cast("int")))
    assert abs(bus.first()[0] - 0.05) <= 0.01

    short = periods.inject_short_trips(drawn, seed=5).select(*keep, F.col("ride").alias("after"))
    j = before.join(short, keep)
    changed = F.col("after") != F.col("ride")
    assert j.where(changed & ~F.col("after").between(1, 5)).isEmpty()
    assert abs(j.agg(F.avg(F.col("after").between(1, 5).cast("int"))).first()[0] - 0.05) <= 0.01

    late = periods.inject_weather_delay(drawn, seed=5).select(*keep, F.col("Delay").alias("after"))
    j = before.join(late, keep)
    extra = F.col("after") - F.col("Delay")
    assert j.where(F.when(F.col("bad_weather"), ~extra.between(10, 60))
                   .otherwise(extra != 0)).isEmpty()

    moved = periods.inject_reroutes(drawn, seed=5).select(*keep, F.col("route").alias("after"))
    j = before.join(moved, keep)
    assert j.where((F.col("after") != F.col("route")) & ~F.col("bad_weather")).isEmpty()
    assert j.where(~F.col("after").between(1, 10)).isEmpty()


def test_clock_minutes_carry_past_midnight(spark):
    rows = [(5, 0, 10, 0, "05:10"), (22, 59, 1, 0, "23:00"), (22, 50, 120, 75, "26:05"),
            (3, 7, 1, 0, "03:08"), (0, 0, 0, 0, "00:00")]
    df = spark.createDataFrame(rows, "h int, m int, ride int, delay int, want string")
    got = df.select(periods.add_clock_minutes(F.col("h"), F.col("m"), F.col("ride"),
                                              F.col("delay")).alias("got"), "want")
    assert got.where(F.col("got") != F.col("want")).isEmpty()
