"""How often jobs read and deal out their trips, which decides what they cost on large tables."""

import pytest

from transitlake.functions.casting import RAW_COLUMNS
from transitlake.operators import  reports, trips

# Lines made up for these tests.
LINES = [("f", "b1", "2024-01-05", "Bus", "R1", "08:00", "08:30", "10", "A", "B", "5"),
         ("f", "b1", "2024-01-05", "Bus", "R2", "08:27", "08:50", "20", "B", "C", "0"),
         ("f", "b2", "2024-01-05", "Bus", "R1", "08:00", "08:30", "10", "A", "B", "5"),
         ("f", "b2", "2024-01-05", "Tram", "R3", "09:00", "09:10", None, "C", None, "1")]


@pytest.fixture
def lines(spark):
    return spark.createDataFrame(LINES, ", ".join(f"{c} string" for c in ["feed", "batch", *RAW_COLUMNS]))


def plan(df) -> str:
    text = df._jdf.queryExecution().executedPlan().toString()
    return text[text.rfind("== Initial Plan =="):] if "== Initial Plan ==" in text else text


def test_station_activity_reads_trips_once(lines):
    activity = reports.station_activity(lines)
    assert plan(activity).count("Scan ExistingRDD") == 1
    assert sorted(map(tuple, activity.collect())) == [("f", "a", 1, 0, 10, 0), ("f", "b", 1, 1, 20, 10), ("f", "c", 1, 1, 0, 20)]


def test_feed_overview_reads_trips_once_beside_the_line_counts(lines):
    overview = trips.feed_overview(lines)
    assert plan(overview).count("Scan ExistingRDD") == 2
    row = overview.first()
    assert (row["batches"], row["lines"], row["trips"], row["routes"], row["stations"]) == (2, 4, 3, 3, 3)


def matches_in_filters(df) -> int:
    """Pattern matches that the filters of a plan make for each line."""
    return sum(line.count("RLIKE") for line in plan(df).splitlines() if "Filter " in line)


def test_filters_parse_a_departure_once(lines):
    loads = reports.hourly_load_profile(lines)
    assert matches_in_filters(loads) == 1
    assert sorted(map(tuple, loads.collect())) == [("f", "bus", 8, 2, 15.0, 0.0), ("f", "tram", 9, 1, None, None)]


def test_headways_deal_out_distinct_trips_once(lines):
    assert plan(reports.route_headways(lines)).count("Exchange hashpartitioning") == 3
