"""Streamed daily windows on hand-built lines, in time zones on both sides of UTC."""

import os
from datetime import datetime, timezone

import pytest

from transitlake.session import run_folder
from transitlake.streaming.trip_streams import LANDED_SCHEMA, daily_delay_windows, land_files, line_stream

SCHEMA = ("feed string, batch string, Date string, TransportType string, Route string, DepartureTime string, "
          "ArrivalTime string, Passengers string, DepartureStation string, ArrivalStation string, Delay string")


@pytest.mark.parametrize("zone", ["America/New_York", "Europe/Paris"])
def test_days_and_watermark(spark, zone):
    # The line for 2090 is a made-up typing error; the last line only moves the watermark on.
    days = ["2023-01-02", "2023-01-02", "2023-01-30", "2090-01-01", "2023-01-03", "2023-06-01"]
    root, before = run_folder(spark, "test-windows"), spark.conf.get("spark.sql.session.timeZone")
    spark.conf.set("spark.sql.session.timeZone", zone)
    try:
        for n, day in enumerate(days):
            spark.createDataFrame([("f", "b", day, "Bus", "R1", "08:00", "08:10", "5", "A", "B", str(n))], SCHEMA).coalesce(
                1).write.mode("append").parquet(f"{root}/in")
        lines = spark.readStream.schema(SCHEMA).option("maxFilesPerTrigger", 1).parquet(f"{root}/in")
        daily_delay_windows(lines, f"{root}/out", f"{root}/checkpoint").awaitTermination()
        got = {(str(r["day"]), r["trips"], r["passengers"]) for r in spark.read.parquet(f"{root}/out").collect()}
    finally:
        spark.conf.set("spark.sql.session.timeZone", before)
    assert got == {("2023-01-02", 2, 10), ("2023-01-03", 1, 5), ("2023-01-30", 1, 5)}


def test_days_after_landing_and_columns_in_another_order(spark, tmp_path):
    # The second line's year is a made-up typing error: past by now, but after its file landed.
    header = "Date,TransportType,Route,DepartureTime,ArrivalTime,Delay,DepartureStation,ArrivalStation,Passengers"
    days = [["2023-01-02", "2025-01-02"], ["2023-01-03"], ["2023-06-01"]]
    (tmp_path / "in" / "f").mkdir(parents=True)
    for n, some in enumerate(days):
        file = tmp_path / "in" / "f" / f"{n}.csv"
        file.write_text("\n".join([header, *(f"{day},Bus,R1,08:00,08:10,3,A,B,50" for day in some)]) + "\n")
        landed = datetime(2023, 6, 2 + n, tzinfo=timezone.utc).timestamp()
        os.utime(file, (landed, landed))
    table = str(tmp_path / "landed")
    land_files(spark, str(tmp_path / "in"), table, str(tmp_path / "landing"), max_files=1).awaitTermination()
    lines = line_stream(spark, table, LANDED_SCHEMA, max_files=1)
    out = str(tmp_path / "out")
    daily_delay_windows(lines, out, str(tmp_path / "checkpoint")).awaitTermination()
    got = {(r["feed"], str(r["day"]), r["trips"], r["max_delay"], r["passengers"]) for r in spark.read.parquet(out).collect()}
    assert got == {("f", "2023-01-02", 1, 3, 50), ("f", "2023-01-03", 1, 3, 50)}
    assert [(r["batch"], r["Date"]) for r in spark.read.parquet(f"{out}-ahead").collect()] == [("0.csv", "2025-01-02")]
