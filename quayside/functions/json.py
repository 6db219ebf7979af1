"""Typed access into raw JSON text.

Raw JSON is parsed once into a VARIANT with ``try_parse_json`` (unreadable text gives null),
and fields are read by JSON type, so that the string ``"5"`` and the number ``5`` stay apart.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def parse_json_or_null(text: Column) -> Column:
    """VARIANT of ``text``, null when it is not one valid JSON document.

    The parser stops at the end of the first document and would accept any text behind it. So the
    text is parsed as the first of two array elements; the second, a hash of the text, is only
    found in its place if nothing else follows the document.
    """
    mark = F.sha2(text, 256)
    both = F.try_parse_json(F.concat(F.lit("["), text, F.lit(',"'), mark, F.lit('"]')))
    return F.when(F.try_variant_get(both, "$[1]", "string") == mark, F.try_variant_get(both, "$[0]", "variant"))


def json_type(variant: Column, path: str) -> Column:
    """Spark type name of the JSON value at ``path`` (``STRING``, ``BIGINT``, ``DOUBLE``, ``OBJECT``...)."""
    return F.schema_of_variant(F.try_variant_get(variant, path, "variant"))


def is_object(variant: Column) -> Column:
    return F.coalesce(F.schema_of_variant(variant).startswith("OBJECT"), F.lit(False))


def json_string(variant: Column, path: str) -> Column:
    """The value at ``path`` when it is a JSON string, else null."""
    return F.when(json_type(variant, path) == "STRING", F.try_variant_get(variant, path, "string"))


def json_number(variant: Column, path: str) -> Column:
    """The value at ``path`` as a double when it is a JSON number, else null."""
    kind = json_type(variant, path)
    numeric = kind.isin("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT") | kind.startswith("DECIMAL")
    return F.when(numeric, F.try_variant_get(variant, path, "double"))


def non_empty(text: Column) -> Column:
    """``text`` unless it is null or the empty string."""
    return F.when(text != "", text)
