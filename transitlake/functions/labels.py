"""Label expressions: delay categories, peak labels, clean text labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Delay category labels, shortest to longest, and their upper bounds in minutes.
NO_DELAY = "Pas de Retard"
SHORT_DELAY = "Retard Court"
MEDIUM_DELAY = "Retard Moyen"
LONG_DELAY = "Long Retard"
SHORT_DELAY_MAX = 10
MEDIUM_DELAY_MAX = 20

# Peak labels and the passenger count from which a trip is peak.
PEAK = "Heure de pointe"
OFF_PEAK = "Heure hors pointe"
PEAK_PASSENGERS = 50


def delay_category(minutes: Column) -> Column:
    """Below 1 no delay, up to 10 short, up to 20 medium, above long; null stays null."""
    return (F.when(minutes < 1, F.lit(NO_DELAY))
            .when(minutes <= SHORT_DELAY_MAX, F.lit(SHORT_DELAY))
            .when(minutes <= MEDIUM_DELAY_MAX, F.lit(MEDIUM_DELAY))
            .when(minutes > MEDIUM_DELAY_MAX, F.lit(LONG_DELAY)))


def peak_label(passengers: Column) -> Column:
    """Peak when at least 50 passengers, off-peak below; null stays null."""
    return (F.when(passengers >= PEAK_PASSENGERS, F.lit(PEAK))
            .when(passengers < PEAK_PASSENGERS, F.lit(OFF_PEAK)))


# White space trimmed from labels: space, tab, newline, vertical tab, form feed, return.
WHITE_SPACE = " \t\n\u000b\f\r"


def clean_label(c: Column) -> Column:
    """Trim surrounding white space and lower-case; blank or null gives null."""
    t = F.lower(F.btrim(c, F.lit(WHITE_SPACE)))
    return F.when(t != "", t)


def archive_name(run_ts: Column, name: Column) -> Column:
    """``archive_<yyyy-MM-dd_HH-mm-ss>-<name>``, the name of an archived file."""
    return F.concat(F.lit("archive_"), F.date_format(run_ts, "yyyy-MM-dd_HH-mm-ss"),
                    F.lit("-"), name)


ARCHIVE_PREFIX_LENGTH = len("archive_") + 19 + 1


def archived_batch(name: Column) -> Column:
    """Batch name of an archived file: the name without its archive prefix."""
    return F.when(name.startswith("archive_"),
                  F.substring(name, ARCHIVE_PREFIX_LENGTH + 1, 1 << 30)).otherwise(name)
