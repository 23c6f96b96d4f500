"""Clock-time expressions on ``HH:mm`` text, computed on integer minutes.

Trip times are wall-clock text. Arrival hours are not wrapped at midnight by
the feeds (``25:10`` is ten past one the next morning), so every computation
here works on integer hours and minutes and formats text only at the edge.
The session time zone never enters.

Jobs parse a clock once into two integer columns with :func:`with_clock`
and build on those, which keeps the generated code small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MINUTES_PER_DAY = 1440

# A field may end with a line break, which counts for nothing; after a rarer one, the field alone is null.
_END = r"(?:\r\n|[\n\r])?"
_ANY_END = r"(?:\r\n|[\n\r\u0085\u2028\u2029])?"
CLOCK_TEXT = rf"^[0-9]+{_ANY_END}:[0-9]+{_ANY_END}(?::|\z)"
#: A clock within 00:00-23:59, whatever its number of leading zeros.
DEPARTURE_TEXT = rf"^0*(?:2[0-3]|[01]?[0-9]){_END}:0*[0-5]?[0-9]{_END}(?::|\z)"


def _field(c: Column, number: int) -> Column:
    return F.split_part(c, F.lit(":"), F.lit(number)).try_cast("int")


def clock_parts(c: Column) -> tuple[Column, Column]:
    """Hour and minute: the first two ``:``-separated fields, both digits.

    Later fields (seconds) are ignored; a single field (``0830``), junk or
    null gives null for both.
    """
    ok = c.rlike(CLOCK_TEXT)
    return F.when(ok, _field(c, 1)), F.when(ok, _field(c, 2))


def with_clock(df: DataFrame, source: str, prefix: str) -> DataFrame:
    """Add ``<prefix>h`` and ``<prefix>m`` parsed from column ``source``."""
    h, m = clock_parts(F.col(source))
    return df.withColumns({f"{prefix}h": h, f"{prefix}m": m})


def departure_minute(c: Column) -> Column:
    """Minutes after midnight of a departure's text within 00:00-23:59, else null.

    The optimizer copies a column's expression into every filter and sum that
    reads it. This one checks and parses the text once, where limits on a
    parsed hour and minute would parse it again for each comparison.
    """
    return F.when(c.rlike(DEPARTURE_TEXT), _field(c, 1) * 60 + _field(c, 2))


def two_digits(x: Column) -> Column:
    """Integer text padded to two digits as ``%02d`` pads it: ``7`` -> ``07``,
    ``123`` and ``-5`` unchanged. Built from string functions that stay in
    generated code, unlike a formatter call per row."""
    text = x.cast("string")
    return F.when((x >= 0) & (x < 10), F.concat(F.lit("0"), text)).otherwise(text)


def format_clock(h: Column, m: Column) -> Column:
    """Zero-padded ``HH:mm``; the hour may exceed 23. Null if either is null."""
    return F.concat(two_digits(h), F.lit(":"), two_digits(m))


def departure_hour(c: Column) -> Column:
    """Hour of a departure's text within 00:00-23:59, else null."""
    return F.when(c.rlike(DEPARTURE_TEXT), _field(c, 1))


def repaired_parts(h: Column, m: Column) -> tuple[Column, Column]:
    """Arrival repaired the original way, as hour and minute.

    A minute above 59 becomes 0 and adds one hour; then an hour above 23 is
    reset to 0 (not wrapped): ``25:10`` -> ``00:10``, ``10:75`` -> ``11:00``.
    """
    carry = m > 59
    hour = (F.when(carry, F.when(h >= 23, F.lit(0)).otherwise(h + 1))
            .otherwise(F.when(h > 23, F.lit(0)).otherwise(h)))
    return hour, F.when(carry, F.lit(0)).otherwise(m)


def minutes_of(h: Column, m: Column) -> Column:
    """``h * 60 + m`` in 64-bit arithmetic, so no text hour can overflow it."""
    return h.cast("long") * 60 + m


def elapsed(departure: Column, arr_h: Column, arr_m: Column) -> Column:
    """Minutes from a departure (see :func:`departure_minute`) to an arrival, modulo one day (0..1439)."""
    return F.pmod(minutes_of(arr_h, arr_m) - departure, F.lit(MINUTES_PER_DAY)).cast("int")


def format_duration(minutes: Column) -> Column:
    """``HH:mm`` text of a duration below one day."""
    return format_clock(F.floor(minutes / 60).cast("int"), F.pmod(minutes, F.lit(60)))


def add_clock_minutes(hour: Column, minute: Column, *extra: Column) -> Column:
    """Clock text of ``hour:minute`` plus minutes; hours carry past 23 unwrapped."""
    total = minute
    for e in extra:
        total = total + e
    return format_clock(hour + F.floor(total / 60).cast("int"), F.pmod(total, F.lit(60)))


def normalize_arrival(c: Column) -> Column:
    """Repaired arrival text of one clock column (see :func:`repaired_parts`)."""
    h, m = clock_parts(c)
    return format_clock(*repaired_parts(h, m))


def elapsed_minutes(departure: Column, arrival: Column) -> Column:
    """Minutes from departure to the unrepaired arrival, modulo one day.

    Null when either clock is unparsable or the departure lies outside
    00:00-23:59: ``22:50`` to ``25:10`` is 140, ``08:00`` to ``07:59`` is 1439.
    """
    return elapsed(departure_minute(departure), *clock_parts(arrival))
