"""Retention of dated datasets: which names carry a date, how old it is, and what expires."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quayside.functions.dated import age_in_days, name_without_date, trailing_date

# The instant and age limit the daily retention run uses unless told otherwise.
DEFAULT_AS_OF = "2024-01-31T12:00:00Z"
DEFAULT_AGE_DAYS = 14


def as_of_literal(as_of: str) -> Column:
    """An ISO instant (with zone) as a timestamp column, independent of the session time zone."""
    return F.lit(as_of).cast("timestamp")


def classify_dated(df: DataFrame, name_col: str = "index_name", as_of: str = DEFAULT_AS_OF,
                   age_days: int = DEFAULT_AGE_DAYS) -> DataFrame:
    """Add ``index_date``, ``age_days``, ``is_future`` and ``status`` ('expired' or 'kept').

    A row expires when its name ends in a real ``YYYY-MM-DD`` date at least ``age_days`` whole
    days away from ``as_of``; the age is absolute, so far-future dates expire too and are
    flagged by ``is_future``. Undated names are always kept.
    """
    instant = as_of_literal(as_of)
    day = trailing_date(F.col(name_col))
    return (
        df.withColumn("index_date", day)
        .withColumn("age_days", age_in_days(F.col("index_date"), instant))
        .withColumn("is_future", F.to_timestamp(F.col("index_date")) > instant)
        .withColumn(
            "status",
            F.when(F.col("age_days") >= F.lit(age_days), F.lit("expired")).otherwise(F.lit("kept")),
        )
    )


def dated_prefix(name: Column) -> Column:
    """Family of a dated name: the name without its trailing date and the hyphen before it."""
    stem = name_without_date(name)
    with_hyphen = F.substring(name, F.lit(1), F.length(name) - 10)
    return F.when(with_hyphen.endswith("-"), stem).otherwise(with_hyphen)


# Multipliers of the size suffixes in a catalog's store_size text.
SIZE_UNITS = {"b": 1.0, "kb": 1024.0, "mb": 1024.0 ** 2, "gb": 1024.0 ** 3}


def size_in_bytes(text: Column) -> Column:
    """Bytes of a size like ``12.3mb`` (suffix b, kb, mb or gb); null when unreadable."""
    number = F.regexp_extract(text, r"^([0-9]*\.?[0-9]+)(b|kb|mb|gb)\z", 1)
    unit = F.regexp_extract(text, r"^([0-9]*\.?[0-9]+)(b|kb|mb|gb)\z", 2)
    factor = F.create_map(*[item for k, v in SIZE_UNITS.items() for item in (F.lit(k), F.lit(v))])
    return F.when(number != "", number.try_cast("double") * F.try_element_at(factor, unit))
