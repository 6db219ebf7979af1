"""Request parameters: a map from name to a list of strings, of which element 0 counts."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

NON_NEGATIVE_INTEGER = r"^[0-9]+\z"


def first_param(params: Column, name: str) -> Column:
    """Element 0 of parameter ``name``; a missing parameter, empty list or empty string is null."""
    value = F.get(F.try_element_at(params, F.lit(name)), 0)
    return F.when(value != "", value)


def resolve_param(params: Column, name: str, fallback: Column | str | None = None) -> Column:
    """First value of ``name``, else ``fallback`` (a column or a literal)."""
    if fallback is None:
        return first_param(params, name)
    other = fallback if isinstance(fallback, Column) else F.lit(fallback)
    return F.coalesce(first_param(params, name), other)


def non_negative_integer(text: Column) -> Column:
    """``text`` as a bigint when it is a run of decimal digits that fits, else null."""
    return F.when(text.rlike(NON_NEGATIVE_INTEGER), text.try_cast("bigint"))
