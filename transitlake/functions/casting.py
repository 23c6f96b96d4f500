"""Typing of raw trip text: whole numbers and calendar dates."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

RAW_COLUMNS = [
    "Date", "TransportType", "Route", "DepartureTime", "ArrivalTime",
    "Passengers", "DepartureStation", "ArrivalStation", "Delay",
]


NUMBER_TEXT = r"^(-?[0-9]+)(\.[0-9]+)?$"
DATE_TEXT = r"^[0-9]{4}-[0-9]{1,2}-[0-9]{1,2}$"


def whole_number(c: Column) -> Column:
    """Text to int: trim blanks, drop one trailing ``.digits``, then ``-?digits``.

    ``12.0`` and ``12.5`` give 12; ``n/a``, ``1e2`` and out-of-range values give
    null. One regular-expression match per value: a mismatch extracts the
    empty string, which casts to null.
    """
    return F.regexp_extract(F.trim(c), NUMBER_TEXT, 1).try_cast("int")


def calendar_date(c: Column) -> Column:
    """Text ``YYYY-M-D`` (one- or two-digit month and day) naming a real day.

    Anything else (``07/03/2023``, ``2023-02-30``, ``n/a``) gives null. The text is
    matched and parsed once, as the optimizer copies this into filters on the date.
    """
    t = F.trim(c)
    return F.when(t.rlike(DATE_TEXT), t.try_cast("date"))


def cast_trips(raw: DataFrame) -> DataFrame:
    """Type Date, Passengers and Delay; every other column passes through."""
    return raw.withColumns({
        "Date": calendar_date(F.col("Date")),
        "Passengers": whole_number(F.col("Passengers")),
        "Delay": whole_number(F.col("Delay")),
    })
