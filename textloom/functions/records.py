"""Delimited-record column expressions.

A record line is split into positional fields.  The rules follow Java's
``String.split``: trailing empty fields are dropped, interior ones stay, and
an empty line has no field at all.  Optionally a run of separators counts as
one, so no interior field is empty.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from textloom.functions.text import _col, strip_cr

# A signed decimal integer: optional sign, then ASCII digits only.
INTEGER_PATTERN = "\\A[+-]?[0-9]+\\z"


def split_fields(line, sep: str = ";", collapse_runs: bool = False) -> Column:
    """Fields of a record line as an array of strings.

    ``sep`` is a Java regular expression.  A trailing CR is removed first.
    With ``collapse_runs`` a run of separators splits once.
    """
    sep_run = f"(?:{sep})+"
    body = F.regexp_replace(strip_cr(line), f"{sep_run}\\z", "")
    pieces = F.split(body, sep_run if collapse_runs else sep)
    return F.when(body == "", F.array().cast("array<string>")).otherwise(pieces)


def field(fields, index: int) -> Column:
    """Zero-based field, or null when the record is too short."""
    return F.get(_col(fields), index)


def is_int32(text) -> Column:
    """True when the text is a plain signed integer that fits 32 bits."""
    t = _col(text)
    return F.coalesce(t.rlike(INTEGER_PATTERN) & t.try_cast("int").isNotNull(), F.lit(False))


def parse_int32(text) -> Column:
    """The integer value, or null when the text is not a valid 32-bit integer."""
    t = _col(text)
    return F.when(is_int32(t), t.try_cast("int"))


def parse_int32_or_fail(text, context) -> Column:
    """The integer value; evaluating an invalid text fails the query."""
    t = _col(text)
    message = F.concat(F.lit("invalid integer "), F.to_json(F.array(F.coalesce(t, F.lit("<missing>")))), F.lit(" in "), _col(context))
    return F.when(is_int32(t), t.try_cast("int")).otherwise(F.raise_error(message).cast("int"))


def split_key_value(line, sep: str = ";") -> Column:
    """[key, value] split at the first separator, or a one-element array."""
    return F.split(strip_cr(line), sep, 2)


def parse_int_column(df, column: str, on_error: str = "fail", context=None):
    """Replace ``column`` by its 32-bit integer value.

    ``on_error="fail"`` makes the query fail on the first invalid text (the
    error names ``context`` when given); ``"drop"`` removes those rows.
    """
    if on_error == "drop":
        return df.where(is_int32(column)).withColumn(column, F.col(column).try_cast("int"))
    if on_error != "fail":
        raise ValueError("on_error must be 'fail' or 'drop'")
    where = context if context is not None else F.lit(column)
    return df.withColumn(column, parse_int32_or_fail(column, where))
