"""Instants, calendar keys and look-back cut-offs, independent of the session time zone.

Text from feeds arrives as ISO date-times with ``Z``, with an offset, with no
zone (meaning UTC) or as a bare date (midnight UTC).  Everything here works in
UTC from epoch arithmetic, so results do not depend on
``spark.sql.session.timeZone``.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# An ISO-8601 date or date-time, optionally with Z or an offset (+hh:mm, +hhmm or +hh).
ISO_INSTANT = r"^\d{4}-\d{2}-\d{2}([T ]\d{2}:\d{2}(:\d{2}(\.\d{1,9})?)?)?(Z|[+-]\d{2}(:?\d{2})?)?$"
_HAS_ZONE = r"(Z|[T ]\d{2}:.*[+-]\d{2}(:?\d{2})?|\d{4}-\d{2}-\d{2}[+-]\d{2}(:?\d{2})?)$"
_OFFSET = r"([+-]\d{2}):?(\d{2})?$"
_DATE_ONLY = r"^\d{4}-\d{2}-\d{2}$"

DAY_SECONDS = 86400
FULL_COPY_DAYS = 10000


def parse_instant(text: Column) -> Column:
    """ISO text to a ``timestamp`` instant; NULL for anything else.

    A missing zone is read as UTC and a bare date as midnight UTC.
    """
    accepted = text.rlike(ISO_INSTANT)
    text = F.regexp_replace(text, r"([T ]\d{2}:\d{2})(?=$|Z|[+-])", "$1:00")  # the cast wants seconds
    minutes = F.regexp_extract(text, r"[+-]\d{2}:?(\d{2})$", 1)
    zoned = (
        F.when(text.rlike(_DATE_ONLY), F.concat(text, F.lit("T00:00:00Z")))
        .when(text.endswith("Z"), text)
        .when(text.rlike(_HAS_ZONE), F.concat(F.regexp_replace(text, _OFFSET, "$1:"), F.when(minutes == "", "00").otherwise(minutes)))
        .otherwise(F.concat(text, F.lit("Z")))
    )
    return F.when(accepted, zoned.try_cast("timestamp"))


def is_iso_instant(text: Column) -> Column:
    """True when ``text`` is an ISO date or date-time that parses."""
    return F.coalesce(text.rlike(ISO_INSTANT) & parse_instant(text).isNotNull(), F.lit(False))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of an instant."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / DAY_SECONDS).cast("int"))


def date_key(ts: Column) -> Column:
    """``yyyyMMdd`` of the instant's UTC date as an integer."""
    d = utc_date(ts)
    return (F.year(d) * 10000 + F.month(d) * 100 + F.dayofmonth(d)).cast("int")


def time_key(ts: Column) -> Column:
    """``HHmmss`` of the instant's UTC time read as an integer (00:05:07 is 507)."""
    secs = F.pmod(F.unix_seconds(ts), F.lit(DAY_SECONDS))
    return (F.floor(secs / 3600) * 10000 + F.floor(F.pmod(secs, 3600) / 60) * 100 + F.pmod(secs, 60)).cast("int")


def hour_floor(ts: Column) -> Column:
    """The start of the UTC hour holding the instant."""
    return F.timestamp_seconds(F.floor(F.unix_seconds(ts) / 3600) * 3600)


def utc_instant(value: str | dt.datetime) -> dt.datetime:
    """A parameter instant as an aware UTC datetime; naive values are UTC."""
    if isinstance(value, str):
        text = value.strip().replace("Z", "+00:00")
        value = dt.datetime.fromisoformat(text)
    if value.tzinfo is None:
        value = value.replace(tzinfo=dt.timezone.utc)
    return value.astimezone(dt.timezone.utc)


def instant_literal(value: str | dt.datetime) -> Column:
    """A ``timestamp`` literal for a parameter instant, built from epoch microseconds."""
    moment = utc_instant(value)
    micros = int(round(moment.timestamp() * 1_000_000))
    return F.timestamp_micros(F.lit(micros))


def lookback_days(days: int = 3, copy_type: str | None = None) -> int:
    """Days to look back: a full copy (``'full'`` in any case) means 10,000 days."""
    if copy_type is not None and copy_type.strip().lower() == "full":
        return FULL_COPY_DAYS
    return int(days)


def cutoff(now: str | dt.datetime, days: int = 3, copy_type: str | None = None) -> dt.datetime:
    """``now`` minus whole 24-hour days; inclusive lower bound of a look-back."""
    return utc_instant(now) - dt.timedelta(days=lookback_days(days, copy_type))
