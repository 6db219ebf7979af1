"""Dates carried at the end of dataset names, and their age against a reference instant."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The trailing date form of a dated index name: four-digit year, month and day joined by hyphens.
TRAILING_DATE_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}\z"
DATE_FORMAT = "yyyy-MM-dd"


def trailing_date(name: Column) -> Column:
    """The calendar date in the last ten characters of ``name``, or null.

    The ten characters must read ``YYYY-MM-DD`` and name a real date (``2024-13-45`` is null).
    Dotted, shorter or other forms give null.
    """
    tail = F.substring(name, -10, 10)
    parsed = F.try_to_timestamp(tail, F.lit(DATE_FORMAT))
    return F.when((F.length(name) >= 10) & tail.rlike(TRAILING_DATE_PATTERN), F.to_date(parsed))


def age_in_days(day: Column, as_of: Column) -> Column:
    """Absolute whole days elapsed between ``day`` at 00:00 UTC and ``as_of``, truncated toward zero."""
    return F.abs(F.timestamp_diff("DAY", F.to_timestamp(day), as_of)).cast("int")


def name_without_date(name: Column) -> Column:
    """The name with its trailing ``-YYYY-MM-DD`` (eleven characters) removed."""
    return F.substring(name, F.lit(1), F.length(name) - 11)
