"""Byte and text encodings used by the log jobs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def base64_text(value: Column) -> Column:
    """Standard padded base64 of ``value`` on one line (null stays null).

    Spark may break long base64 output into 76-character lines; message exports need one line.
    """
    return F.translate(F.base64(value), "\r\n", "")


def utf8_text(value: Column) -> Column:
    """``value`` decoded as UTF-8, or null when the bytes are not valid UTF-8."""
    return F.try_validate_utf8(value.cast("string"))
