"""Column types of CSV exports, found from all their fields.

Spark's own schema inference judges by its casts and stops at the first type
that seems to fit.  Here a column's type is the narrowest one that holds all
its fields.  What has to be known for that (how many fields are filled, and
whether all of them are whole numbers, decimal numbers or times) adds up over
rows, so one aggregation finds every type, in any order of rows and files.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

WHOLE = r"^[+-]?[0-9]+$"
DECIMAL = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?$"
#: ISO-8601 date and time, with or without a zone.
TIME = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}(:[0-9]{2}([.,][0-9]+)?)?(Z|[+-][0-9]{2}(:?[0-9]{2})?)?$"


def _field(name: str) -> Column:
    """The field without spaces around it; null if nothing remains."""
    return F.nullif(F.trim(F.col(f"`{name}`")), F.lit(""))


def _time(field: Column) -> Column:
    """An ISO-8601 text as a time; Spark's cast wants seconds and a decimal point."""
    whole = F.regexp_replace(field, "(T[0-9]{2}:[0-9]{2})(Z|[+-]|$)", "$1:00$2")
    return F.translate(whole, ",", ".").try_cast("timestamp")


def column_types(rows: DataFrame) -> DataFrame:
    """The type of every column of ``rows``, whose fields are all text.

    Output: ``position`` from 0, ``name``, ``type`` and ``filled``, the number
    of fields with more than spaces in them.  ``type`` is ``bigint`` when all
    filled fields are whole numbers within 64 bits, else ``double`` when all
    are decimal numbers, else ``timestamp`` when all are ISO-8601 times, else
    ``string``, also for a column without filled fields.
    """
    found = []
    for position, name in enumerate(rows.columns):
        field = _field(name)
        filled = F.count(field)
        fits = {
            "bigint": field.rlike(WHOLE) & field.try_cast("bigint").isNotNull(),
            "double": field.rlike(DECIMAL),
            "timestamp": field.rlike(TIME) & _time(field).isNotNull(),
        }
        kind = F.lit("string")
        for name_of, test in reversed(fits.items()):
            kind = F.when((filled > 0) & F.bool_and(field.isNull() | test), name_of).otherwise(kind)
        found.append(F.struct(F.lit(position).alias("position"), F.lit(name).alias("name"), kind.alias("type"), filled.alias("filled")))
    return rows.agg(F.array(*found).alias("found")).select(F.inline("found"))


def typed(rows: DataFrame, types: DataFrame) -> DataFrame:
    """``rows`` with the types that :func:`column_types` found; fields of spaces only are null.

    Text columns keep the spaces around their fields.
    """
    kinds = {r["name"]: r["type"] for r in types.select("name", "type").collect()}  # one row for each column
    columns = []
    for name in rows.columns:
        field, kind = _field(name), kinds[name]
        value = F.col(f"`{name}`") if kind == "string" else _time(field) if kind == "timestamp" else field.cast(kind)
        columns.append(F.when(field.isNotNull(), value).alias(name))
    return rows.select(*columns)
