"""Time expressions: ISO capture times, audit stamps and capture stamps."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

# yyyy-MM-dd, then optionally T or space, HH:mm, :ss, a fraction of up to six
# digits and a Z or +hh:mm offset.
_ISO_INSTANT = (
    r"^[0-9]{4}-[0-9]{2}-[0-9]{2}"
    r"(?:[T ][0-9]{2}:[0-9]{2}(?::[0-9]{2})?(?:\.[0-9]{1,6})?(?:Z|[+-][0-9]{2}:[0-9]{2})?)?\z"
)


def parse_iso_instant(c: str | Column) -> Column:
    """ISO date-time text to a timestamp; text without an offset is UTC.

    The text is matched against the accepted ISO shapes first and completed
    to ``yyyy-MM-ddTHH:mm:ss[.f]offset``, so the result does not depend on the
    session time zone.  Unreadable text is null.

    Text that matches has its parts at fixed places, so one match per value is enough.
    """
    col = F.col(c) if isinstance(c, str) else c
    length = F.char_length(col)
    has_seconds = F.substring(col, 17, 1) == ":"
    to_seconds = F.when(has_seconds, col).otherwise(F.concat(F.substring(col, 1, 16), F.lit(":00"), F.substring(col, F.lit(17), length)))
    has_offset = F.endswith(col, F.lit("Z")) | F.substring(col, -6, 1).isin("+", "-")
    full = F.when(length == 10, F.concat(col, F.lit("T00:00:00Z"))).otherwise(
        F.concat(to_seconds, F.when(has_offset, F.lit("")).otherwise(F.lit("Z")))
    )
    return F.when(col.rlike(_ISO_INSTANT), F.try_to_timestamp(full))


def as_utc(ts: dt.datetime) -> dt.datetime:
    """A timezone-aware UTC datetime; naive input is taken to be UTC."""
    if ts.tzinfo is None:
        return ts.replace(tzinfo=dt.timezone.utc)
    return ts.astimezone(dt.timezone.utc)


def run_timestamp(run_ts: dt.datetime) -> Column:
    """The run's audit time as one literal, identical on every row and every
    destination written by the run."""
    return F.lit(as_utc(run_ts)).cast("timestamp")


def iso_text(run_ts: dt.datetime) -> str:
    """UTC ISO text without offset: ``yyyy-MM-ddTHH:mm:ss`` plus a dot and six
    fraction digits unless the microseconds are zero."""
    return as_utc(run_ts).replace(tzinfo=None).isoformat()


def capture_text(run_ts: dt.datetime) -> Column:
    """Capture time of fetched records as ISO text (see ``iso_text``)."""
    return F.lit(iso_text(run_ts))


def capture_date(run_ts: dt.datetime) -> Column:
    """UTC date of the capture time, used as the snapshot's ingest_date."""
    return F.lit(as_utc(run_ts).date()).cast("date")


def logical_run_time(newest: dt.date) -> dt.datetime:
    """Default run time of a batch: midnight UTC at the end of its newest input
    day.  Using it instead of the wall clock makes reruns reproducible."""
    return dt.datetime.combine(newest + dt.timedelta(days=1), dt.time(), dt.timezone.utc)
