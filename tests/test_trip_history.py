"""The trip history does not depend on how batches were loaded, and reports read it like raw lines."""

import os

import pytest
from pyspark.sql import functions as F

from tests.conftest import assert_same_rows
from transitlake.functions.casting import RAW_COLUMNS
from transitlake.operators import reports
from transitlake.plans import jobs
from transitlake.session import load_table

SCHEMA = "feed string, batch string, " + ", ".join(f"{c} string" for c in RAW_COLUMNS)


def batch(spark, name: str, days: list[str], delay: str = "3"):
    """Made-up lines, one per day."""
    return spark.createDataFrame([("f", name, d, "Bus", "R1", "23:50", "24:10", "5", "A", "B", delay) for d in days], SCHEMA)


@pytest.mark.parametrize("report", [reports.daily_route_delay, reports.hourly_load_profile, reports.journey_time_histogram,
                                    ])
def test_reports_read_the_history(spark, data_dir, report):
    folder = os.path.join(data_dir, "sf0.001")
    assert_same_rows(report(jobs.trip_history(spark, folder)), report(load_table(spark, folder, "trip_rows")).toPandas())


def test_columns_named_like_those_of_a_trips_table_are_no_trips_table(spark):
    lines = batch(spark, "b", ["2023-01-02"] * 2).withColumns({"first_batch": F.lit("x"), "lines": F.lit(7)})
    assert reports.typed_trips(lines).select("lines").collect() == [(2,)]
