"""Column expressions for dirty text fields.

All of these are built-in, JVM-side expressions: they stay inside
whole-stage code generation and never call Python.  Under ANSI mode a plain
``cast`` raises on malformed text, so every lenient conversion goes through
``try_cast``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Wide enough for any int-range value, with room for fractional digits so
# truncation toward zero happens on the exact decimal, not a rounded one.
_DECIMAL_TEXT = "decimal(38,18)"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def trimmed_decimal(text: Column | str) -> Column:
    """Text trimmed of spaces and read as a decimal number; null if malformed."""
    return F.trim(_col(text)).try_cast(_DECIMAL_TEXT)


def lenient_int(text: Column | str) -> Column:
    """Text to int, truncated toward zero: ``' 612 '`` → 612, ``'12.7'`` → 12.

    Null, empty, non-numeric or out-of-range text gives null.
    """
    return trimmed_decimal(text).try_cast("int")


def lenient_long(text: Column | str) -> Column:
    """Text to bigint with the same rules as :func:`lenient_int`."""
    return trimmed_decimal(text).try_cast("bigint")


def parse_duration(text: Column | str = "duration") -> Column:
    """Trip duration text in seconds to a whole number of seconds."""
    return lenient_int(text)


def blank_to_null(text: Column | str) -> Column:
    """Empty text reads as null; any other text is kept exactly."""
    c = _col(text)
    return F.when(c != "", c)


def valid_coordinates(lat_text: Column | str, lon_text: Column | str) -> tuple[Column, Column]:
    """Validated (lat, lon) doubles from coordinate text.

    Both come back null unless both texts, trimmed of spaces, read as
    decimal numbers with latitude in [-90, 90] and longitude in [-180, 180].
    """
    lat = trimmed_decimal(lat_text)
    lon = trimmed_decimal(lon_text)
    ok = lat.between(-90, 90) & lon.between(-180, 180)
    return (
        F.when(ok, lat.cast("double")),
        F.when(ok, lon.cast("double")),
    )


def us_date(text: Column | str) -> Column:
    """``M/D/YYYY`` text to a date; any other text gives null."""
    c = _col(text)
    well_formed = c.rlike(r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}$")
    return F.when(well_formed, F.try_to_date(c, "M/d/yyyy"))


def in_box(lon: Column | str, lat: Column | str, box: tuple[float, float, float, float]) -> Column:
    """True when (lon, lat) lies in the inclusive box (min_lon, max_lon, min_lat, max_lat).

    A null coordinate is outside (the result is false, never null).
    """
    min_lon, max_lon, min_lat, max_lat = box
    inside = _col(lon).between(min_lon, max_lon) & _col(lat).between(min_lat, max_lat)
    return F.coalesce(inside, F.lit(False))


def epoch_millis(ts: Column | str) -> Column:
    """Timestamp as whole milliseconds since 1970-01-01 UTC."""
    return F.unix_millis(_col(ts))
