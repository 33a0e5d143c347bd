"""Coordinate text checks and exact grid cells, computed on the decimal text itself."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An optional minus sign, digits, and optionally a point followed by digits.
NUMBER_SHAPE = r"\A-?\d+(\.\d+)?\z"
ZERO_SHAPE = r"\A-?0+(\.0+)?\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _int_digits(text: Column) -> Column:
    """Integer part without sign or leading zeros ('' for zero)."""
    return F.regexp_extract(text, r"\A-?0*(\d*)", 1)


def _frac_digits(text: Column) -> Column:
    return F.regexp_extract(text, r"\.(\d+)\z", 1)


def _outside(text: Column, limit: int) -> Column:
    """True when |text| > limit, decided exactly on the digits."""
    digits = _int_digits(text)
    frac_nonzero = _frac_digits(text).rlike("[1-9]")
    too_long = F.char_length(digits) > len(str(limit))
    whole = F.when(F.char_length(digits) == 0, F.lit(0)).otherwise(
        F.when(too_long, F.lit(limit + 1)).otherwise(digits.cast("int"))
    )
    return (whole > limit) | ((whole == limit) & frac_nonzero)


def coordinate_problem(latitude: Column | str, longitude: Column | str) -> Column:
    """Why a coordinate pair is unusable, or null when both parts are valid.

    missing: either text empty (or null); not_number: either not a plain decimal;
    out_of_range: latitude beyond +-90 or longitude beyond +-180; zero: both zero.
    """
    lat, lon = _col(latitude), _col(longitude)
    missing = F.coalesce(lat, F.lit("")).eqNullSafe("") | F.coalesce(lon, F.lit("")).eqNullSafe("")
    not_number = ~(lat.rlike(NUMBER_SHAPE) & lon.rlike(NUMBER_SHAPE))
    out_of_range = _outside(lat, 90) | _outside(lon, 180)
    zero = lat.rlike(ZERO_SHAPE) & lon.rlike(ZERO_SHAPE)
    return (
        F.when(missing, F.lit("missing"))
        .when(not_number, F.lit("not_number"))
        .when(out_of_range, F.lit("out_of_range"))
        .when(zero, F.lit("zero"))
    )


def grid_cell(value: Column | str) -> Column:
    """floor(value * 100) of a plain decimal text, exact (no floating point)."""
    v = _col(value)
    negative = v.startswith("-")
    digits = _int_digits(v)
    frac = _frac_digits(v)
    padded = F.rpad(frac, 2, "0")
    shifted = F.concat(F.when(digits == "", F.lit("0")).otherwise(digits), F.substring(padded, 1, 2)).cast("bigint")
    rest_nonzero = frac.rlike("^..0*[1-9]")
    return (
        F.when(negative, -shifted - F.when(rest_nonzero, F.lit(1)).otherwise(F.lit(0)))
        .otherwise(shifted)
        .cast("int")
    )
