"""Fleets, fair route delays, delay features and the catalogue against plain computations on small rows."""

from __future__ import annotations

import random

import numpy as np
import pytest

from transitlake.operators.catalogue import describe_columns
from transitlake.operators.route_effects import fair_route_delay, route_levels

SCHEMA = ("batch string, feed string, Date string, TransportType string, Route string, DepartureTime string, "
          "ArrivalTime string, Passengers string, DepartureStation string, ArrivalStation string, Delay string")


def line(date="2025-01-06", route="r1", leaves="08:00", arrives="08:30", start="a", end="b", delay="0", mode="bus"):
    return ("b1", "f", date, mode, route, leaves, arrives, "1", start, end, delay)


def clock_text(minute):
    return f"{minute // 60:02d}:{minute % 60:02d}"


def smallest_fleet(trips, turnaround):
    """Vehicles needed, by matching each trip with at most one trip after it."""
    follows = {i: [j for j, b in enumerate(trips) if a[3] == b[2] and b[0] >= a[1] + turnaround] for i, a in enumerate(trips)}
    taken = {}

    def place(i, seen):
        for j in follows[i]:
            if j not in seen:
                seen.add(j)
                if j not in taken or place(taken[j], seen):
                    taken[j] = i
                    return True
        return False

    return len(trips) - sum(place(i, set()) for i in follows)


def test_route_levels_equal_dense_least_squares():
    draw = np.random.default_rng(3)
    # Routes 0-5 share days 0-8, routes 6-7 share days 9-10, route 8 runs alone on day 11.
    pairs = [(r, d) for r in range(6) for d in range(9) if draw.random() < 0.5 or d == r or d == r + 1]
    pairs += [(6, 9), (6, 10), (7, 10), (8, 11)]
    route, day = np.array(pairs).T
    _, day = np.unique(day, return_inverse=True)
    trips = draw.integers(1, 50, len(pairs))
    delay = draw.integers(-5, 60, len(pairs)) * trips
    weight = np.sqrt(trips)
    design = np.hstack([np.eye(9)[route], np.eye(day.max() + 1)[day]])
    fitted = np.linalg.lstsq(design * weight[:, None], delay / weight, rcond=None)[0]
    levels, effects = fitted[:9], fitted[9:]
    for members in (range(6), (6, 7), (8,)):
        inside = np.isin(route, members)
        levels[list(members)] += (trips * effects[day])[inside].sum() / trips[inside].sum()
    np.testing.assert_allclose(route_levels(route, day, trips, delay), levels, atol=1e-8)


def test_long_chain_of_routes_is_solved():
    # Each route shares one day with the next, so that levels depend on each other over the whole chain.
    route, day = np.repeat(np.arange(300), 2), np.repeat(np.arange(301), 2)[1:-1]
    truth, effect = np.arange(300) % 7, np.arange(301) % 5
    levels = route_levels(route, day, np.ones(600), truth[route] + effect[day])
    np.testing.assert_allclose(levels, truth + effect[day].mean(), atol=1e-6)


def test_a_slow_day_changes_no_difference_between_routes(spark):
    def rows(extra):
        return [line(f"2025-01-0{d}", route=r, leaves=f"0{n}:00", delay=str(base + n + (extra if d == 2 else 0)))
                for r, base, days in (("r1", 3, (1, 2)), ("r2", 9, (2, 3)), ("r3", 4, (1, 3))) for d in days for n in range(d + 2)]

    def levels(extra):
        odd = [line("?"), line(route=None), line(delay="late")]
        found = fair_route_delay(spark.createDataFrame(rows(extra) + odd, SCHEMA)).collect()
        return {r.route: r.adjusted_delay for r in found}

    calm, slow = levels(0), levels(50)
    assert set(calm) == {"r1", "r2", "r3"}
    for route in ("r2", "r3"):
        assert slow[route] - slow["r1"] == pytest.approx(calm[route] - calm["r1"])


def test_catalogue_of_odd_and_empty_tables(spark):
    table = spark.sql("""SELECT * FROM VALUES (10L, '', TIMESTAMP_NTZ'2025-01-01 00:00:00.50'), (9L, 'b', NULL),
        (-3L, 'B', NULL), (9L, NULL, NULL), (10L, 'b', NULL) AS t(`n.o`, word, at)""")
    described = [tuple(r)[1:] for r in describe_columns(table, "t").orderBy("position").collect()]
    assert described == [("n.o", 1, "bigint", 5, 0, 3, "-3", "10", "9", 2), ("word", 2, "string", 5, 1, 3, "", "b", "b", 2),
                         ("at", 3, "timestamp_ntz", 5, 4, 1, *["2025-01-01 00:00:00.5"] * 3, 1)]
    empty = [tuple(r)[4:] for r in describe_columns(table.where("false"), "t").collect()]
    assert empty == [(0, 0, 0, None, None, None, 0)] * 3
