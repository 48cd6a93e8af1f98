"""Lenient JSON reading shared by the review, metadata and post readers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

# Accept single-quoted strings and bare field names, as a lenient JSON reader does.
LENIENT_OPTIONS = {
    "mode": "PERMISSIVE",
    "allowSingleQuotes": "true",
    "allowUnquotedFieldNames": "true",
}
STRICT_OPTIONS = {"mode": "PERMISSIVE", "allowSingleQuotes": "false"}

# A quoted string (group 1), or a Python-literal ``None`` outside of one.
_STRING_OR_NONE = r"""("[^"\\]*+(?:\\.[^"\\]*+)*+"|'[^'\\]*+(?:\\.[^'\\]*+)*+')|\bNone\b"""
# Marks the places found; it can't occur in valid JSON.
_MARK = "\u0001"
_PLAIN_NUMBER = r"^[+-]?\d+(\.\d*)?([eE][+-]?\d+)?$"


def parse_object(text: Column, schema: StructType, options: dict[str, str] = LENIENT_OPTIONS) -> Column:
    """The text's fields if it is exactly one JSON object, else null.

    It is read as the only element of an array, so a second object or other text after
    the first is noticed.
    """
    items = F.from_json(F.concat(F.lit("["), text, F.lit("]")), ArrayType(schema), options)
    return F.when((F.size(items) == 1) & text.rlike(r"^\s*\{(?s:.*)\}\s*$"), F.get(items, 0))


def plain_number(text: Column) -> Column:
    """The number that a text in plain decimal notation states, else null (also for ``NaN`` or ``5d``)."""
    return F.when(F.trim(text).rlike(_PLAIN_NUMBER), F.trim(text).try_cast("double"))


def parse_once(df, text: Column, schema: StructType, alias: str = "p", options: dict[str, str] = LENIENT_OPTIONS):
    """``df`` plus the parsed struct ``alias``, parsed exactly once per row.

    The parse sits inside a one-element ``explode``: Catalyst cannot push a
    later filter on the parsed fields below a generator, so the filter cannot
    inline (and so repeat) the JSON parse.
    """
    keep = [c for c in df.columns]
    return df.select(*keep, F.explode(F.array(parse_object(text, schema, options))).alias(alias))


def is_object(parsed: Column) -> Column:
    """True when the text parsed as one JSON object (not blank, null, an array or broken)."""
    return parsed.isNotNull()


def python_literal_to_json(text: Column) -> Column:
    """Turn Python-literal ``None`` values into JSON ``null``, but not the word inside quoted strings."""
    marked = F.regexp_replace(text, _STRING_OR_NONE, f"$1{_MARK}")
    strings_restored = F.regexp_replace(marked, f"([\"']){_MARK}", "$1")
    return F.when(text.contains("None"), F.replace(strings_restored, F.lit(_MARK), F.lit("null"))).otherwise(text)
