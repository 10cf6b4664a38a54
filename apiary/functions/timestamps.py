"""UTC instants from the mixed time texts of readings."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_TIME_TEXT = r"^\s*([0-9]{4}-[0-9]{2}-[0-9]{2})[T ]([0-9]{2}:[0-9]{2}:[0-9]{2}(?:\.[0-9]{1,6})?)(Z|[+-][0-9]{2}:[0-9]{2})?\s*\z"


def utc_instant(text: Column) -> Column:
    """The instant that a date, time and optional offset name; without offset it is UTC.

    NULL, other texts and impossible dates or times give NULL.  The session's time zone
    has no influence.
    """
    date, time, offset = (F.regexp_extract(text, _TIME_TEXT, k) for k in (1, 2, 3))
    offset = F.when(offset == "", F.lit("Z")).otherwise(offset)
    return F.when(text.rlike(_TIME_TEXT), F.concat(date, F.lit("T"), time, offset).try_cast("timestamp"))


def utc_date(instant: Column) -> Column:
    """The UTC date of an instant, whatever the session's time zone."""
    return F.date_add(F.lit("1970-01-01").cast("date"), F.floor(F.unix_micros(instant) / 86_400_000_000).cast("int"))
