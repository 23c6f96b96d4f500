"""Enrichment, storage decisions and kept tables against rows worked out by hand."""

from __future__ import annotations

import csv
import io

import pytest
from pyspark.sql import functions as F

from transitlake.functions.casting import RAW_COLUMNS
from transitlake.operators import enrich, reports, trips, zones
from transitlake.session import run_folder

COLUMNS = ["feed", "batch", *RAW_COLUMNS]

RAW_LINES = """\
data-01.csv,2023-01-01,Bus,Route_1,08:00,08:10,49,Station_1,Station_2,0
data-01.csv,2023-01-01,Train,Route_1,08:00,09:00,50,Station_2,Station_3,15
data-01.csv,2023-01-02,Tram,Route_1,22:50,25:10,99,Station_3,Station_3,30
data-01.csv,2023-01-02,Bus,Route_2,03:15,03:36,1,Station_4,Station_5,4
data-01.csv,2023-01-03,Metro,Route_2,22:50,24:05,100,Station_5,Station_6,
data-01.csv,2023-01-03,Metro,,10:00,10:75,20,Station_6,Station_7,7
data-02.csv,2023-02-01,Bus,Route_1,12:00,13:05,10,Station_1,Station_2,2
"""

#: Batch, day, repaired arrival, journey, category, peak label, and the route's three statistics.
ENRICHED = {
    ("data-01.csv", "2023-01-01", "08:10", "00:10", "Retard Court", "Heure hors pointe", 15.0, 66.0, 45),
    ("data-01.csv", "2023-01-01", "09:00", "01:00", "Pas de Retard", "Heure de pointe", 15.0, 66.0, 45),
    ("data-01.csv", "2023-01-02", "00:10", "01:20", "Retard Moyen", "Heure de pointe", 15.0, 66.0, 45),
    ("data-01.csv", "2023-01-02", "03:36", "00:21", "Long Retard", "Heure hors pointe", 4.0, 50.5, 4),
    ("data-01.csv", "2023-01-03", "00:05", "01:15", "Retard Moyen", "Heure de pointe", 4.0, 50.5, 4),
    ("data-01.csv", "2023-01-03", "11:00", "01:00", "Pas de Retard", "Heure hors pointe", None, None, None),
    ("data-02.csv", "2023-02-01", "13:05", "01:05", "Retard Court", "Heure hors pointe", 2.0, 10.0, 2),
}

JOURNEYS = [
    ("08:00", "08:00", "00:00", "Pas de Retard"), ("08:00", "08:01", "00:01", "Retard Court"),
    ("08:00", "08:10", "00:10", "Retard Court"), ("08:00", "08:11", "00:11", "Retard Moyen"),
    ("08:00", "08:20", "00:20", "Retard Moyen"), ("08:00", "08:21", "00:21", "Long Retard"),
    ("08:00", "09:00", "01:00", "Pas de Retard"), ("08:00", "09:05", "01:05", "Retard Court"),
    ("08:00", "07:59", "23:59", "Long Retard"), ("22:50", "24:05", "01:15", "Retard Moyen"),
    ("22:50", "25:10", "01:20", "Retard Moyen"), ("22:59", "26:14", "01:15", "Retard Moyen"),
]


def lines_of(spark, rows):
    return spark.createDataFrame([tuple(r) for r in rows], ", ".join(f"{c} string" for c in COLUMNS))


@pytest.fixture
def raw(spark):
    return lines_of(spark, [["007", *(v or None for v in row)] for row in csv.reader(io.StringIO(RAW_LINES))])


def test_enriched_batches(raw):
    found = enrich.enrich_trips(raw).collect()
    assert len(found) == len(ENRICHED)
    assert {(r["batch"], str(r["Date"]), r["ArrivalTime"], r["CurrentDelay"], r["CategoryLate"], r["PeakHours"],
             r["AverageDelay"], r["AveragePassengers"], r["TotalTrips"]) for r in found} == ENRICHED


def test_journeys_over_midnight(spark):
    rows = [["f", f"{n}.csv", "2023-01-01", "Bus", "R", a, b, "1", "S", "T", "0"]
            for n, (a, b, _, _) in enumerate(JOURNEYS)]
    found = {r["batch"]: (r["CurrentDelay"], r["CategoryLate"]) for r in enrich.enrich_trips(lines_of(spark, rows)).collect()}
    assert found == {f"{n}.csv": (journey, category) for n, (_, _, journey, category) in enumerate(JOURNEYS)}


def listing_of(spark, **areas):
    rows = [(area, "f", f"data-0{n}.csv") for area, numbers in areas.items() for n in numbers]
    return spark.createDataFrame(rows, "area string, feed string, name string")


def numbers(frame, column):
    return sorted(int(r[column][-5]) for r in frame.collect())


@pytest.mark.parametrize("live, done, pending, purged", [
    ([], [], [], []),
    ([1, 2, 3, 4, 5], [], [1, 2, 3, 4, 5], []),
    ([1, 2, 3, 4, 5], [1, 2], [3, 4, 5], [1, 2]),
    ([1, 2, 3, 4, 5], [1, 2, 3, 4, 5], [], [1, 2, 3, 4, 5]),
    ([4, 5], [1, 4], [5], [4]),
])
def test_pending_and_purgeable_batches(spark, raw, live, done, pending, purged):
    listing = listing_of(spark, raw=live, processed=done)
    assert numbers(zones.pending_batches(listing), "batch") == pending
    assert numbers(zones.purge_processed_raw(listing, raw), "batch") == purged


@pytest.mark.parametrize("held, archived, all_but_latest", [
    ([], [], []),
    ([1, 2, 3, 4], [], []),
    ([1, 2, 3, 4, 5], [1, 2, 3], [1, 2, 3]),
    ([1, 2, 3, 4, 5, 6], [], [1, 2, 3, 4]),
])
def test_archived_batches(spark, held, archived, all_but_latest):
    listing = listing_of(spark, raw=held)
    plan = zones.archive_plan(listing, zones.RAW, "2023-06-01 09:05:07")
    assert numbers(plan, "name") == archived
    assert {r["archive_name"] for r in plan.collect()} == {
        f"archive_2023-06-01_09-05-07-data-0{n}.csv" for n in archived}
    assert numbers(zones.retention_keep_latest(listing), "name") == all_but_latest


def test_corrected_batch_leaves_no_quarantined_line(spark, raw):
    root = run_folder(spark, "test-validated")
    _, before = trips.quarantine_lines(raw, root)
    assert {tuple(r) for r in before.collect()} == {("007", "data-01.csv", 4, 2), ("007", "data-02.csv", 1, 0)}
    corrected = raw.where("batch = 'data-01.csv'").fillna({"Delay": "1", "Route": "Route_3"})
    lines, after = trips.quarantine_lines(corrected, root)
    assert {tuple(r) for r in after.collect()} == {("007", "data-01.csv", 6, 0), ("007", "data-02.csv", 1, 0)}
    assert lines.count() == 7


def test_many_batches_are_checked_into_few_folders(spark, raw, tmp_path):
    many = raw.crossJoin(spark.range(40)).withColumn("batch", F.concat("batch", F.col("id").cast("string"))).drop("id")
    _, counts = trips.quarantine_lines(many, str(tmp_path / "checked"))
    assert counts.count() == 80
    assert len({p.parent for p in tmp_path.rglob("part-*")}) <= 16


def test_reports_read_the_distinct_trips_table(spark, raw):
    repeated = raw.unionAll(raw)
    kept = trips.write_distinct_trips(repeated, run_folder(spark, "test-trips"))
    assert kept.count() == 7 and {r["lines"] for r in kept.collect()} == {2}
    for report in (reports.daily_route_delay, reports.station_pair_flows, trips.night_departures):
        assert sorted(map(str, report(kept).collect())) == sorted(map(str, report(repeated).collect()))


@pytest.mark.parametrize("merge", [enrich.merge_route_stats, reports.upsert_feed_month_kpis])
def test_merging_again_changes_nothing(spark, raw, merge):
    root = run_folder(spark, "test-merged")
    once = sorted(map(str, merge(spark, root, raw).collect()))
    assert once and sorted(map(str, merge(spark, root, raw).collect())) == once


def test_headways_of_two_days(spark):
    clocks = [("2023-01-01", "08:10"), ("2023-01-01", "08:00"), ("2023-01-01", "08:30"), ("2023-01-01", "24:10"),
              ("2023-01-02", "10:00"), ("2023-01-02", "10:00")]
    rows = lines_of(spark, [["f", "b.csv", day, "Bus", "R1", at, "23:00", str(n), "A", "B", "0"]
                            for n, (day, at) in enumerate(clocks)])
    [row] = reports.route_headways(rows).collect()
    assert (row["headways"], row["avg_headway"], row["max_headway"]) == (3, 10.0, 20)
    assert row["expected_wait"] == pytest.approx(500 / 60)


def test_cube_levels_add_up(raw):
    rows = reports.route_delay_cube(raw).collect()
    total = {}
    for r in rows:
        total[r["grouped_by"]] = total.get(r["grouped_by"], 0) + r["trips"]
    assert len(total) == 16 and set(total.values()) == {7}
    [route] = [r for r in rows if r["grouped_by"] == "route" and r["route"] == "route_1"]
    assert (route["trips"], route["passengers"], route["total_delay"], route["avg_delay"]) == (4, 208, 47, 11.75)
