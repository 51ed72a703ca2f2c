"""Value conversions: event-time text, ids, money and rounding."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# ISO-8601 event times: a date, optionally followed by 'T' or a space and
# hh:mm, optional :ss, an optional fraction of up to six digits, and an
# optional 'Z' or +hh:mm / -hh:mm offset.  Groups: date, hour, minute,
# second, fraction, zone.
ISO_EVENT_TIME = (
    r"^([0-9]{4}-[0-9]{2}-[0-9]{2})"
    r"(?:[T ]([0-9]{2}):([0-9]{2})(?::([0-9]{2})(?:\.([0-9]{1,6}))?)?"
    r"(Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)

_CANONICAL_FORMAT = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"


def _part(text: Column, group: int, default: str | None = None) -> Column:
    got = F.regexp_extract(text, ISO_EVENT_TIME, group)
    if default is None:
        return got
    return F.when(got == "", F.lit(default)).otherwise(got)


def parse_event_time(text: Column) -> Column:
    """Parse event-time text into a timestamp, or null.

    Accepted texts match ``ISO_EVENT_TIME``; a missing zone means UTC and a
    date alone means midnight UTC.  Impossible calendar dates (February 30),
    hour 24 and out-of-range offsets also become null.  A plain cast reads most
    texts; only what it refuses, such as a zone after hh:mm, is rewritten into
    one canonical layout and parsed again, which takes far longer.
    """
    zone = _part(text, 6)
    canonical = F.concat(
        _part(text, 1), F.lit("T"),
        _part(text, 2, "00"), F.lit(":"), _part(text, 3, "00"), F.lit(":"),
        _part(text, 4, "00"), F.lit("."), F.rpad(_part(text, 5), 6, "0"),
        F.when((zone == "") | (zone == "Z"), F.lit("+00:00")).otherwise(zone),
    )
    return F.when(text.rlike(ISO_EVENT_TIME), F.coalesce(
        text.try_cast("timestamp"),
        F.try_to_timestamp(canonical, F.lit(_CANONICAL_FORMAT))))


def utc_day(ts: Column) -> Column:
    """Calendar day of a timestamp; the jobs pin the session zone to UTC."""
    return F.to_date(ts)


def to_bigint(value: Column) -> Column:
    """A whole number, or its text, as bigint; anything else becomes null.
    ``12.0`` is whole, ``12.5`` is not."""
    exact = value.cast("string").try_cast("decimal(38,10)")
    return F.when(exact == F.floor(exact), exact.try_cast("bigint"))


def to_money(value: Column) -> Column:
    """A number or numeric text as decimal(18,2), rounded half up to cents.

    Text that is not a number, and values too large for the type, become
    null.
    """
    return value.cast("string").try_cast("decimal(18,2)")


def round_half_up(value: Column, places: int = 2) -> Column:
    """Round a double half up (away from zero) to ``places`` decimals."""
    return F.round(value.cast("decimal(38,10)"), places).cast("double")


def percent(part: Column, whole: Column) -> Column:
    """``part / whole * 100`` rounded half up to two decimals, as double.

    Computed in decimal arithmetic so the rounding is exact; 0 when ``whole``
    is 0.
    """
    exact = F.try_divide(part.cast("decimal(38,0)") * F.lit(100), whole)
    return F.coalesce(F.round(exact, 2).cast("double"), F.lit(0.0))
