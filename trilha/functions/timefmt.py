"""Timestamps written as and read from ISO-8601 text."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

ISO_UTC_PATTERN = "yyyy-MM-dd'T'HH:mm:ss.SSSSSS'Z'"


def iso_utc_text(ts: Column | None = None) -> Column:
    """ISO-8601 text of ``ts`` (default: the query's current instant) in UTC.

    The conversion goes through ``to_utc_timestamp`` of the session zone, so the
    text is UTC whatever ``spark.sql.session.timeZone`` says.
    """
    ts = F.current_timestamp() if ts is None else ts
    zone = F.current_timezone()
    return F.date_format(F.to_utc_timestamp(ts, zone), ISO_UTC_PATTERN)


_INSTANT = (r"\A[0-9]{4}-[0-9]{2}-[0-9]{2}T[0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?"
            r"(Z|[+-]([01][0-9]|2[0-3]):[0-5][0-9])?\z")


def iso_instant(text: Column) -> Column:
    """The instant that ISO-8601 text names; null for any other text.

    Seconds are required, with up to six decimals. The offset may be ``Z``, ``+hh:mm``
    or ``-hh:mm``; without one the time is in UTC, whatever the session's zone.
    """
    offset = F.right(text, F.lit(6))
    shifted = offset.rlike(r"\A[+-]")
    minutes = F.substring(offset, 2, 2).try_cast("int") * 60 + F.substring(offset, 5, 2).try_cast("int")
    local = F.when(shifted, F.left(text, F.length(text) - 6)).otherwise(F.rtrim(text, F.lit("Z")))
    micros = F.unix_micros(F.concat(local, F.lit("Z")).try_cast("timestamp"))
    east = F.when(shifted, F.when(offset.startswith("-"), -minutes).otherwise(minutes)).otherwise(0)
    return F.when(text.rlike(_INSTANT), F.timestamp_micros(micros - east.cast("long") * 60_000_000))


def utc_date(ts: Column) -> Column:
    """The UTC date of an instant, whatever the session's zone."""
    return F.to_date(F.to_utc_timestamp(ts, F.current_timezone()))
