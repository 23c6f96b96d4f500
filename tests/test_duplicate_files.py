"""Duplicate batch detection on hand-built batches, against its reference SQL.

The sample tables hold no re-delivered batch, so the cases are built here:
a reordered copy, a copy with other repeat counts, copies with nulls, a
third copy, and an identical batch in another feed.
"""

from __future__ import annotations

import duckdb
import pandas as pd

from tests.conftest import assert_same_rows
from transitlake.operators import trips
from transitlake.plans.reference_sql import reference_sql

RAW = ["feed", "batch", "Date", "TransportType", "Route", "DepartureTime", "ArrivalTime",
       "Passengers", "DepartureStation", "ArrivalStation", "Delay"]


def _line(i, route="R1", station=None):
    return ["2023-01-02", "Bus", route, f"08:{i:02d}", "09:00", "10", station, "B", "1"]


def _batches():
    # Made-up batches for the test.
    base = [_line(1), _line(2), _line(2), _line(3, station="A")]
    rows = []
    rows += [["f1", "data-01.csv", *r] for r in base]
    rows += [["f1", "data-01 (1).csv", *r] for r in reversed(base)]         # reordered copy
    rows += [["f1", "data-02.csv", *r] for r in [_line(1), _line(2), _line(3, station="A")]]
    rows += [["f1", "data-02b.csv", *r] for r in [_line(1), _line(1), _line(2), _line(3, station="A")]]
    rows += [["f1", "copy.csv", *r] for r in base]                           # third copy
    rows += [["f2", "data-09.csv", *r] for r in base]                        # other feed
    rows += [["f1", "x.csv", *r] for r in [[None] * 9, [None] * 9]]
    rows += [["f1", "y.csv", *r] for r in [[None] * 9, [None] * 9]]          # null lines
    rows += [["f1", "z.csv", *r] for r in [[None] * 9, [""] + [None] * 8]]   # empty is not null
    return pd.DataFrame(rows, columns=RAW)


def test_duplicate_batches_match_reference_sql(spark):
    pdf = _batches()
    df = spark.createDataFrame(pdf.astype(object).where(pdf.notna(), None),
                               ", ".join(f"{c} string" for c in RAW))
    con = duckdb.connect()
    con.register("trip_rows", pdf)
    expected = con.execute(reference_sql("duplicate_file_detection")).df()
    got = trips.duplicate_file_detection(df)
    assert len(expected) == 3
    assert_same_rows(got, expected)
