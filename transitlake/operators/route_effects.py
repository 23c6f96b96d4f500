"""Routes compared fairly: a route's own delay apart from that of the days on which it ran."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from transitlake.operators.trips import typed_trips

# The equations are solved once what is left of them is this small a part of the delays.
TOLERANCE = 1e-13


def linked_groups(route: np.ndarray, day: np.ndarray) -> np.ndarray:
    """For each route, the smallest route number that a chain of shared days links it to."""
    group = np.arange(route.max() + 1)
    while True:
        by_day = np.full(day.max() + 1, len(group))
        np.minimum.at(by_day, day, group[route])
        linked = group.copy()
        np.minimum.at(linked, route, by_day[day])
        linked = linked[linked]
        if np.array_equal(linked, group):
            return group
        group = linked


def route_levels(route: np.ndarray, day: np.ndarray, trips: np.ndarray, delay: np.ndarray) -> np.ndarray:
    """Least-squares levels of routes 0, 1, ... when each delay is a route's level plus a day's effect.

    One entry per route and day that occur together, with the number of trips
    and the sum of their delays. The effects average 0 over the trips of each
    linked group. The days' effects are eliminated, and conjugate gradients
    solve the rest with a few sums over the entries a step, without a matrix.
    """
    trips, delay = trips.astype(float), delay.astype(float)
    per_route, per_day = np.bincount(route, trips), np.bincount(day, trips)
    group = linked_groups(route, day)
    group_trips = np.bincount(group, per_route)

    def centred(levels: np.ndarray) -> np.ndarray:
        """Levels that average 0 over the trips of each linked group."""
        return levels - (np.bincount(group, per_route * levels) / np.maximum(group_trips, 1))[group]

    def without_days(sums: np.ndarray) -> np.ndarray:
        """Per route, the sum of what remains once each day's mean is taken off its trips."""
        mean = np.bincount(day, sums) / per_day
        return np.bincount(route, sums - trips * mean[day])

    left = without_days(delay)
    levels = np.zeros(len(per_route))
    goal = TOLERANCE * np.sqrt((np.bincount(route, np.abs(delay)) ** 2 / per_route).sum())
    step = scaled = left / per_route
    size = left @ scaled
    for _ in range(10 * len(levels) + 100):
        if np.sqrt(max(size, 0)) <= goal:
            break
        pushed = without_days(trips * step[route])
        length = size / (step @ pushed)
        levels, left = levels + length * step, left - length * pushed
        scaled = centred(left / per_route)
        size, before = left @ scaled, size
        step = scaled + size / before * step
    mean = np.bincount(group, np.bincount(route, delay)) / np.maximum(group_trips, 1)
    return centred(levels) + mean[group]


def fair_route_delay(raw: DataFrame) -> DataFrame:
    """Per feed and route: trips, mean delay, and the delay left once the effect of its days is taken out.

    Trips are summed per route and day before a feed's routes are solved
    together, so a task holds a feed's timetable of routes by days, however many
    trips ran. Trips without a date, route or delay are left out.
    """
    trips = typed_trips(raw).where(F.col("Date").isNotNull() & F.col("route").isNotNull() & F.col("Delay").isNotNull())
    cells = trips.groupBy("feed", "route", F.unix_date("Date").alias("day")).agg(
        F.count("*").alias("trips"), F.sum("Delay").alias("delay"))

    def solve(feed: pd.DataFrame) -> pd.DataFrame:
        route, names = pd.factorize(feed["route"], sort=True)
        day, _ = pd.factorize(feed["day"])
        count = np.bincount(route, feed["trips"])
        return pd.DataFrame({
            "feed": feed["feed"].iloc[0], "route": names, "trips": count.astype("int64"),
            "avg_delay": np.bincount(route, feed["delay"]) / count,
            "adjusted_delay": route_levels(route, day, feed["trips"].to_numpy(), feed["delay"].to_numpy())})

    return cells.groupBy("feed").applyInPandas(
        solve, "feed string, route string, trips long, avg_delay double, adjusted_delay double")
