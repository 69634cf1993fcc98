"""Market time and time-text conversions that do not depend on the session zone.

All stored instants are UTC. Market time is UTC+7 with no daylight saving, so
every shift is a fixed number of microseconds applied to ``unix_micros``; dates
come from ``date_from_unix_date`` and text from arithmetic on the epoch. None of
these expressions reads ``spark.sql.session.timeZone``.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_SECOND = 1_000_000
MICROS_PER_MINUTE = 60 * MICROS_PER_SECOND
MICROS_PER_HOUR = 60 * MICROS_PER_MINUTE
MICROS_PER_DAY = 24 * MICROS_PER_HOUR

# Market time is UTC+7 all year.
MARKET_OFFSET_HOURS = 7
MARKET_OFFSET_MICROS = MARKET_OFFSET_HOURS * MICROS_PER_HOUR

# Trading sessions in market time, ends included: 09:00:00-11:30:00 and 13:00:00-15:00:00.
TRADING_SESSIONS = (("09:00:00", "11:30:00"), ("13:00:00", "15:00:00"))

# Snapshot stamps name the poll's fetch second in UTC, e.g. 03-04-2024-02-00-08.
STAMP_FORMAT = "MM-dd-yyyy-HH-mm-ss"
# Feed dates after dropping the weekday and the offset, e.g. '04 Mar 2024 14:15:51'.
PUB_DATE_FORMAT = "d MMM yyyy HH:mm:ss"


def _clock_micros(hms: str) -> int:
    h, m, s = (int(x) for x in hms.split(":"))
    return h * MICROS_PER_HOUR + m * MICROS_PER_MINUTE + s * MICROS_PER_SECOND


def micros(ts: Column) -> Column:
    """Microseconds since the epoch of a timestamp column."""
    return F.unix_micros(ts)


def shifted_micros(ts: Column, hours: int = MARKET_OFFSET_HOURS) -> Column:
    """Epoch microseconds of the wall clock ``hours`` ahead of UTC."""
    return F.unix_micros(ts) + F.lit(hours * MICROS_PER_HOUR)


def day_of_micros(m: Column) -> Column:
    """The UTC calendar date of an epoch-microsecond value."""
    return F.date_from_unix_date(F.floor(m / F.lit(MICROS_PER_DAY)).cast("int"))


def market_date(ts: Column) -> Column:
    """The UTC+7 calendar date of an instant."""
    return day_of_micros(shifted_micros(ts))


def market_time_of_day(ts: Column) -> Column:
    """Microseconds since midnight market time."""
    return F.pmod(shifted_micros(ts), F.lit(MICROS_PER_DAY))


def in_trading_hours(ts: Column) -> Column:
    """True when the instant falls in a trading session (ends included, microsecond precision).

    There is no weekday or holiday test: the rule only looks at the clock.
    """
    tod = market_time_of_day(ts)
    cond = None
    for start, end in TRADING_SESSIONS:
        part = tod.between(_clock_micros(start), _clock_micros(end))
        cond = part if cond is None else cond | part
    return cond


def trading_session(ts: Column) -> Column:
    """'morning' or 'afternoon' for instants in trading hours, else null."""
    tod = market_time_of_day(ts)
    (m0, m1), (a0, a1) = TRADING_SESSIONS
    return (F.when(tod.between(_clock_micros(m0), _clock_micros(m1)), F.lit("morning"))
            .when(tod.between(_clock_micros(a0), _clock_micros(a1)), F.lit("afternoon")))


def truncate_micros(ts: Column, unit_micros: int) -> Column:
    """An instant truncated to a whole unit (minute, hour) counted from the epoch, UTC."""
    m = F.unix_micros(ts)
    return F.timestamp_micros(F.floor(m / F.lit(unit_micros)) * F.lit(unit_micros))


def truncate_minute(ts: Column) -> Column:
    return truncate_micros(ts, MICROS_PER_MINUTE)


def truncate_hour(ts: Column) -> Column:
    return truncate_micros(ts, MICROS_PER_HOUR)


def iso_from_micros(m: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of the UTC wall clock at epoch microseconds ``m``."""
    days = F.floor(m / F.lit(MICROS_PER_DAY))
    tod = m - days * F.lit(MICROS_PER_DAY)
    return F.when(m.isNotNull(), F.format_string(
        "%sT%02d:%02d:%02d",
        F.date_from_unix_date(days.cast("int")).cast("string"),
        F.floor(tod / F.lit(MICROS_PER_HOUR)),
        F.pmod(F.floor(tod / F.lit(MICROS_PER_MINUTE)), F.lit(60)),
        F.pmod(F.floor(tod / F.lit(MICROS_PER_SECOND)), F.lit(60)),
    ))


def iso_utc(ts: Column) -> Column:
    """``yyyy-MM-ddTHH:mm:ss`` text of an instant in UTC."""
    return iso_from_micros(F.unix_micros(ts))


def parse_utc(text: Column, pattern: str) -> Column:
    """Read wall-clock text in ``pattern`` as a UTC instant; null when it does not parse."""
    return F.try_to_timestamp(F.concat(text, F.lit(" +0000")), F.lit(pattern + " Z"))


def stamp_instant(stamp: Column) -> Column:
    """The UTC instant named by a snapshot stamp (``MM-dd-yyyy-HH-mm-ss``)."""
    return parse_utc(stamp, STAMP_FORMAT)


def stamp_to_iso(stamp: Column) -> Column:
    """Snapshot stamp ``MM-dd-yyyy-HH-mm-ss`` rewritten as ``yyyy-MM-ddTHH:mm:ss``."""
    return iso_utc(stamp_instant(stamp))


def iso_instant(iso: Column) -> Column:
    """The UTC instant of ``yyyy-MM-ddTHH:mm:ss`` text."""
    return parse_utc(iso, "yyyy-MM-dd'T'HH:mm:ss")


def pub_date_micros(pub_date: Column) -> Column:
    """Epoch microseconds of a feed ``pubDate`` as the article job reads it.

    The first five characters (weekday and comma) and the last six (the written
    offset) are dropped, the rest is read as ``d MMM yyyy HH:mm:ss`` with English
    month names, and a fixed 7 hours is subtracted: the written offset is ignored
    and UTC+7 is assumed. Null when the text does not parse.
    """
    text = F.substr(pub_date, F.lit(6), F.length(pub_date) - F.lit(11))
    parsed = parse_utc(text, PUB_DATE_FORMAT)
    return F.unix_micros(parsed) - F.lit(MARKET_OFFSET_MICROS)


def normalize_pub_date(pub_date: Column) -> Column:
    """A feed ``pubDate`` as ``yyyy-MM-ddTHH:mm:ss`` UTC text, or null when unreadable."""
    return iso_from_micros(pub_date_micros(pub_date))


def snapshot_day(stamp: Column) -> Column:
    """Market date of a snapshot stamp, 1970-01-01 where the stamp cannot be read."""
    return F.coalesce(market_date(stamp_instant(stamp)), F.lit("1970-01-01").cast("date"))
