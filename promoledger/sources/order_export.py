"""Orders from the database's nightly text exports.

A line is one stored row: eight fields between tab characters, ``\\N`` for
null. Inside a memo, tab, line feed, carriage return and backslash are written
as ``\\t``, ``\\n``, ``\\r`` and ``\\\\``. Times are zone-less UTC. Lines that were cut
off, or that hold a value of the wrong form, are unreadable: they are never
guessed at, but can be set aside with :func:`unreadable_lines`.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = (
    ("order_id", "bigint"),
    ("user_id", "bigint"),
    ("created_at", "timestamp_ntz"),
    ("kind", "int"),
    ("status", "int"),
    ("paid_amount", "bigint"),
    ("memo", "string"),
    ("updated_at", "timestamp_ntz"),
)
NULL_MARK = r"\N"
WHOLE_NUMBER = r"^-?[0-9]+$"
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"


def _unescaped(text: Column) -> Column:
    """Text with its escapes resolved; written backslashes are split off first, so they start no other escape."""
    plain = lambda part: F.replace(
        F.replace(F.replace(part, F.lit(r"\t"), F.lit("\t")), F.lit(r"\n"), F.lit("\n")), F.lit(r"\r"), F.lit("\r")
    )
    return F.array_join(F.transform(F.split(text, r"\\\\", -1), plain), "\\")


def _value(field: Column, kind: str) -> Column:
    """The field as its type, null where it does not have that type's form."""
    if kind == "string":
        return _unescaped(field)
    return F.when(field.rlike(TIME if kind == "timestamp_ntz" else WHOLE_NUMBER), field.try_cast(kind))


def _parsed(lines: DataFrame) -> DataFrame:
    parts = lines.select("line_id", "line", F.split("line", "\t", -1).alias("parts"))
    readable = F.size("parts") == len(FIELDS)
    values = []
    for place, (name, kind) in enumerate(FIELDS):
        field = F.get("parts", F.lit(place))
        value = F.when(field != NULL_MARK, _value(field, kind))
        if kind != "string":
            readable = readable & ((field == NULL_MARK) | value.isNotNull())
        values.append(value.alias(name))
    return parts.select("line_id", "line", *values, F.coalesce(readable, F.lit(False)).alias("readable"))


def exported_orders(lines: DataFrame) -> DataFrame:
    """line_id and the eight typed fields of every readable line."""
    return _parsed(lines).where("readable").drop("line", "readable")


def unreadable_lines(lines: DataFrame) -> DataFrame:
    """The lines that :func:`exported_orders` leaves out, unchanged."""
    return _parsed(lines).where("not readable").select("line_id", "line")
