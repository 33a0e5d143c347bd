"""Parsing of call time text and calendar days, strict and null-safe."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Accepted call time layouts: 12-hour with an AM/PM marker, or 24-hour.
TWELVE_HOUR_SHAPE = r"\A\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2} (AM|PM)\z"
TWENTY_FOUR_HOUR_SHAPE = r"\A\d{2}/\d{2}/\d{4} \d{2}:\d{2}:\d{2}\z"

DAY_SHAPE = r"\A\d{2}/\d{2}/\d{4}\z"
DAY_FORMAT = "MM/dd/yyyy"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def is_call_time_shape(date_time: Column | str) -> Column:
    """True when the text has the digit layout of a call time, valid date or not."""
    c = _col(date_time)
    return F.coalesce(c.rlike(TWELVE_HOUR_SHAPE) | c.rlike(TWENTY_FOUR_HOUR_SHAPE), F.lit(False))


def parse_call_time(date_time: Column | str) -> Column:
    """Wall-clock timestamp (no time zone) of a call time in one of the two feed layouts;
    null unless a real date and time.

    The date part must be a real calendar date and the clock fields in range (01-12 with
    AM/PM, or 00-23); the timestamp is assembled from the fields, so the session time
    zone plays no part. The day, the costly part, is parsed in one place only.
    """
    c = _col(date_time)
    twelve = c.rlike(TWELVE_HOUR_SHAPE)
    shaped = twelve | c.rlike(TWENTY_FOUR_HOUR_SHAPE)
    day = _strict_day(F.substring(c, 1, 10))
    hour = F.substring(c, 12, 2).try_cast("int")
    minute = F.substring(c, 15, 2).try_cast("int")
    second = F.substring(c, 18, 2).try_cast("int")
    pm = F.substring(c, 21, 2) == "PM"
    hour24 = F.when(twelve, F.when(hour == 12, F.lit(0)).otherwise(hour) + F.when(pm, F.lit(12)).otherwise(F.lit(0))).otherwise(hour)
    hour_ok = F.when(twelve, hour.between(1, 12)).otherwise(hour.between(0, 23))
    valid = shaped & hour_ok & minute.between(0, 59) & second.between(0, 59)
    stamp = day.cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), hour24, minute, second.cast("decimal(18,6)"))
    return F.when(F.coalesce(valid, F.lit(False)), stamp)


def wall_clock_micros(ts: Column | str) -> Column:
    """Microseconds since 1970-01-01 00:00 of a wall-clock timestamp, from its date and
    clock fields, so no time zone or daylight-saving rule enters."""
    t = _col(ts).cast("timestamp_ntz")
    days = F.unix_date(F.to_date(t)).cast("bigint")
    seconds = F.date_part(F.lit("SECOND"), t)
    return (
        days * F.lit(86_400_000_000)
        + F.hour(t).cast("bigint") * F.lit(3_600_000_000)
        + F.minute(t).cast("bigint") * F.lit(60_000_000)
        + (seconds * F.lit(1_000_000)).cast("bigint")
    )


def hours_between(start: Column | str, end: Column | str) -> Column:
    """end - start in hours of wall-clock time, as a double (exact to the microsecond)."""
    return (wall_clock_micros(end) - wall_clock_micros(start)) / F.lit(3_600_000_000.0)


def _strict_day(text: Column) -> Column:
    """Date of an MM/dd/yyyy text, null unless it names a real date.

    The parsed date must print back to the same text, which also holds under a lenient
    (legacy) parser that would roll 02/30 over into March.
    """
    parsed = F.try_to_date(text, DAY_FORMAT)
    return F.when(text.rlike(DAY_SHAPE) & (F.date_format(parsed, DAY_FORMAT) == text), parsed)


def calendar_day(date_time: Column | str) -> Column:
    """Calendar date of the first ten characters read as MM/dd/yyyy; null unless a real date."""
    return _strict_day(F.substring(_col(date_time), 1, 10))


# Further layouts that feeds use: ISO, and a short one with a two-digit year of this century.
ISO_SHAPE = r"\A(\d{4})-(\d{2})-(\d{2})T(\d{2}:\d{2}:\d{2})\z"
SHORT_SHAPE = r"\A(\d{1,2})/(\d{1,2})/(\d{2}) (\d{1,2}):(\d{2})\z"


def parse_any_call_time(date_time: Column | str) -> Column:
    """Wall-clock timestamp of a call time in any layout that feeds use; null unless a real time.

    The ISO and short layouts are rewritten as a 24-hour feed time and parsed as such.
    """
    c = _col(date_time)
    month, day, year, hour, minute = (F.regexp_extract(c, SHORT_SHAPE, i) for i in range(1, 6))
    short = F.concat(F.lpad(month, 2, "0"), F.lit("/"), F.lpad(day, 2, "0"), F.lit("/20"), year, F.lit(" "), F.lpad(hour, 2, "0"), F.lit(":"), minute, F.lit(":00"))
    return parse_call_time(F.when(c.rlike(SHORT_SHAPE), short).otherwise(F.regexp_replace(c, ISO_SHAPE, "$2/$3/$1 $4")))
