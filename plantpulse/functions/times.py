"""Timestamp, epoch-millisecond and calendar-period expressions.

All functions return :class:`~pyspark.sql.Column` expressions made of
built-in Spark functions, so they stay inside whole-stage code generation.
None of them depends on the session time zone: zones are always explicit.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Wire format of timestamps in health-check records: milliseconds and an
#: ISO-8601 offset ('Z' for UTC).
WIRE_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSXXX"

#: Exact shape a wire timestamp must have before it is parsed: four-digit
#: year, exactly three fraction digits, 'Z' or +HH:MM / -HH:MM, nothing after.
WIRE_SHAPE = (r"^[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}\.[0-9]{3}"
              r"(Z|[+-][0-9]{2}:[0-9]{2})\z")

#: A numeric event key: optional minus sign and decimal digits, nothing else.
NUMERIC_TEXT = r"^-?[0-9]+\z"

#: A timestamp whose numbers may have any size: year, month, day, hour, minute,
#: second, milliseconds and offset, with blanks allowed before each of them and
#: any text behind.
ROLLING_SHAPE = (r"(?s)^[ \t]*([0-9]{4})-[ \t]*([0-9]{1,4})-[ \t]*([0-9]{1,4})T[ \t]*([0-9]{1,4}):[ \t]*([0-9]{1,4})"
                 r":[ \t]*([0-9]{1,4})\.[ \t]*([0-9]{1,9})[ \t]*(Z|[+-](?:[01][0-9]|2[0-3]):[0-5][0-9]).*\z")

MICROS_PER_DAY = 86_400_000_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP, rounded down (also before 1970)."""
    return F.unix_millis(_col(ts))


def ntz_as_utc(ts: Column | str) -> Column:
    """Read a TIMESTAMP_NTZ as a UTC wall clock and return the instant.

    The epoch is written as text cast to TIMESTAMP_NTZ, which involves no
    zone; the difference in microseconds is then an epoch offset.
    """
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    micros = F.timestamp_diff("MICROSECOND", epoch, _col(ts))
    return F.timestamp_micros(micros)


def floor_multiple(ms: Column | str, step: int) -> Column:
    """Round an integer down toward the past to a multiple of ``step``.

    Null where that multiple lies below the smallest BIGINT.
    """
    c = _col(ms)
    return F.try_subtract(c, F.pmod(c, F.lit(step).cast("long")))


def trunc_multiple(ms: Column | str, step: int) -> Column:
    """Round an integer toward zero to a multiple of ``step``.

    Spark's ``%`` keeps the sign of the dividend, so this truncates the way
    integer division in most languages does; it differs from
    :func:`floor_multiple` only for negative inputs (before 1970).
    """
    c = _col(ms)
    return c - c % F.lit(step).cast("long")


def trunc_div(ms: Column | str, step: int) -> Column:
    """Integer division truncated toward zero (SQL ``div``), exact for BIGINT."""
    return F.call_function("div", _col(ms), F.lit(step).cast("long"))


def second_of_minute(ms: Column | str) -> Column:
    """Second of the minute, 0 to 59, of epoch milliseconds.

    The milliseconds are first divided by 1000 truncating toward zero, then
    taken modulo 60 with a non-negative result.
    """
    return F.pmod(trunc_div(ms, 1000), F.lit(60).cast("long")).cast("int")


def numeric_key(text: Column | str) -> Column:
    """Parse text that is an optional minus and decimal digits into BIGINT.

    Anything else (blanks, signs, fractions, words, values beyond BIGINT)
    gives null.
    """
    c = _col(text)
    return F.when(c.rlike(NUMERIC_TEXT), c.try_cast("long"))


def parse_wire_timestamp(text: Column | str) -> Column:
    """Parse wire-format text strictly; anything not of the exact form is null.

    The exact shape (:data:`WIRE_SHAPE`) is checked with a regular
    expression; text of that shape is ISO-8601, which Spark's own timestamp
    cast reads without a pattern formatter and about twice as fast. The cast
    rejects impossible dates, times and offsets (30 February, hour 24,
    +19:00) instead of rolling them over, exactly as the strict parser for
    :data:`WIRE_FORMAT` does.
    """
    c = _col(text)
    return F.when(c.rlike(WIRE_SHAPE), c.try_cast("timestamp"))


def parse_rolling_timestamp(text: Column | str) -> Column:
    """Parse wire-like text leniently: numbers out of range roll over.

    2024-02-30 is 1 March 2024, month 0 the December before, and minute 90
    half past the next hour. The digits after the point are a number of
    milliseconds, so ``.5`` is 5 ms. Text without a fraction or an offset
    (:data:`ROLLING_SHAPE`) is null.
    """
    c = _col(text)
    part = F.split(F.regexp_replace(c, ROLLING_SHAPE, "$1,$2,$3,$4,$5,$6,$7,$8"), ",")
    year, month, day, hour, minute, second, millis = (part[i].try_cast("long") for i in range(7))
    months = year * 12 + month - 1
    first = F.make_date(floor_multiple(months, 12) / 12, F.pmod(months, F.lit(12)) + 1, F.lit(1))
    days = F.unix_date(first).cast("long") + day - 1
    ahead = F.when(part[7] == "Z", F.lit(0)).otherwise(
        (F.substring(part[7], 2, 2).try_cast("int") * 60 + F.substring(part[7], 5, 2).try_cast("int"))
        * F.when(part[7].startswith("-"), -1).otherwise(1))
    wall = (((days * 24 + hour) * 60 + minute - ahead) * 60 + second) * 1000 + millis
    return F.when(c.rlike(ROLLING_SHAPE), F.timestamp_millis(wall))


def format_wire_timestamp(ts: Column | str, zone: str = "UTC") -> Column:
    """Render an instant as wire text in ``zone``: local time and its offset.

    The zone is passed to the formatter explicitly, so the result does not
    depend on the session time zone; the instant is truncated to the earlier
    millisecond.
    """
    c = _col(ts)
    opts = {"timestampFormat": WIRE_FORMAT, "timeZone": zone}
    return F.when(c.isNotNull(), F.to_csv(F.struct(c.alias("t")), opts))


def local_date(ts: Column | str, zone: str = "UTC") -> Column:
    """Calendar date that a clock in ``zone`` shows at an instant."""
    wall = F.unix_micros(F.from_utc_timestamp(_col(ts), zone))
    days = (wall - F.pmod(wall, F.lit(MICROS_PER_DAY))) / F.lit(MICROS_PER_DAY)
    return F.date_from_unix_date(days.cast("int"))


def as_date(value: dt.date | str | Column) -> Column:
    """A DATE literal from a date, ISO text or column."""
    if isinstance(value, Column):
        return value.cast("date")
    if isinstance(value, dt.date):
        value = value.isoformat()
    return F.lit(value).cast("date")


def uptime_period(start: Column, end: Column) -> Column:
    """Calendar period from ``start`` to ``end`` (both DATE) as a struct.

    Fields ``years``, ``months`` and ``days`` follow the ISO calendar rule: count
    whole months first, then the remaining days, borrowing one month when the
    day of month has not been reached yet. ``total_days`` is the plain
    difference in days. Everything is null when either date is null.
    """
    months = (F.year(end) - F.year(start)) * 12 + F.month(end) - F.month(start)
    day_gap = F.dayofmonth(end) - F.dayofmonth(start)
    borrow = (months > 0) & (day_gap < 0)
    lend = (months < 0) & (day_gap > 0)
    whole = (F.when(borrow, months - 1).when(lend, months + 1).otherwise(months))
    days = (F.when(borrow, F.datediff(end, F.add_months(start, months - 1)))
            .when(lend, day_gap - F.dayofmonth(F.last_day(end)))
            .otherwise(day_gap))
    years = trunc_div(whole, 12)
    return F.when(start.isNotNull() & end.isNotNull(), F.struct(
        years.cast("int").alias("years"),
        (whole % 12).cast("int").alias("months"),
        days.cast("int").alias("days"),
        F.datediff(end, start).alias("total_days"),
    ))
