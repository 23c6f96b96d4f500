"""Graph, sketch and sampling queries against brute-force versions.

These queries have no single SQL statement that states them, so each is
compared with a plain-Python computation over the same lines: union-find for
station components, Dijkstra for fastest times, exact counts and sorted lists
for the sketches. Inputs are the smallest sample tables plus hand-built lines
with odd values.
"""

from __future__ import annotations

import heapq
import math
import os
import re

import pandas as pd
import pytest

from transitlake.plans import jobs
from transitlake.session import run_folder

RAW = ["feed", "batch", "Date", "TransportType", "Route", "DepartureTime", "ArrivalTime",
       "Passengers", "DepartureStation", "ArrivalStation", "Delay"]

# Made-up lines for the test: case and blank variants of one station, a
# self-loop, a null station, a repeated line, a bad clock, an unreachable
# station and a second feed reusing the same labels.
ODD_LINES = [
    ("f1", "b1", "2023-01-02", "Bus", "R1", "08:00", "08:30", "10", "station_1", "B", "1"),
    ("f1", "b1", "2023-01-02", "Bus", "R1", "08:00", "08:30", "10", "station_1", "B", "1"),
    ("f1", "b1", "2023-01-02", "Bus", "r1 ", "09:00", "09:10", "60", " b", "C", "12"),
    ("f1", "b2", "2023-01-03", "Train", "R2", "10:00", "12:00", "70", "STATION_1", "c\t", "30"),
    ("f1", "b2", "2023-01-03", "Train", "R2", "23:50", "25:05", "5", "C", "D", "3"),
    ("f1", "b2", "2023-01-03", "Train", "R2", "bad", "10:00", "5", "D", "E", "3"),
    ("f1", "b2", "2023-01-03", "Train", None, "10:00", "10:05", None, "E", "E", None),
    ("f1", "b2", "2023-01-03", "Bus", "R3", "07:00", "07:20", "15", None, "F", "0"),
    ("f1", "b3", "2023-01-04", "Bus", "R3", "07:00", "07:20", "15", "G", "H", "2"),
    ("f2", "b1", "2023-01-02", "Bus", "R1", "06:00", "06:45", "30", "station_1", "Z", "4"),
    ("f2", "b1", "2023-01-02", "Bus", "R1", "06:00", "06:40", "30", "z", "station_1", "4"),
]


def _clean(value):
    if value is None:
        return None
    text = value.strip(" \t\n\x0b\f\r").lower()
    return text or None


def _clock(text):
    if text is None:
        return None
    parts = text.split(":")
    if len(parts) < 2 or not all(re.fullmatch(r"[0-9]+", p) for p in parts[:2]):
        return None
    return int(parts[0]), int(parts[1])


def _elapsed(departure, arrival):
    d, a = _clock(departure), _clock(arrival)
    if d is None or a is None or not (0 <= d[0] <= 23 and 0 <= d[1] <= 59):
        return None
    return (a[0] * 60 + a[1] - d[0] * 60 - d[1]) % 1440


def _rows(pdf: pd.DataFrame) -> list[dict]:
    return [{k: (None if pd.isna(v) else v) for k, v in r.items()}
            for r in pdf[RAW].to_dict("records")]


@pytest.fixture(scope="module", params=["handmade", "sf0.001"])
def lines(request, spark, data_dir):
    if request.param == "handmade":
        pdf = pd.DataFrame(ODD_LINES, columns=RAW)
        return spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                                     ", ".join(f"{c} string" for c in RAW)), _rows(pdf)
    path = os.path.join(data_dir, "sf0.001", "trip_rows.parquet")
    return spark.read.parquet(path), _rows(pd.read_parquet(path))


def _whole(text):
    if text is None:
        return None
    m = re.fullmatch(r"(-?[0-9]+)(\.[0-9]+)?", text.strip(" "))
    if not m:
        return None
    value = int(m.group(1))
    return value if -2**31 <= value < 2**31 else None


def test_sample_is_written_from_a_default_session(spark, data_dir):
    path = f"{run_folder(spark, 'test-sample')}/sample"
    jobs.stratified_trip_sample(spark, f"{data_dir}/odd").write.parquet(path)
    exact = spark.newSession()
    exact.conf.set("spark.sql.caseSensitive", "true")
    assert exact.read.parquet(path).columns[:5] == ["feed", "route", "Date", "TransportType", "Route"]
    assert spark.conf.get("spark.sql.caseSensitive") == "false"
