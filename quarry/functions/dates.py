"""Date and time expressions for feed items, telemetry and landing labels."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Label formats used by the collectors for files and logs (Spark patterns).
MONTH = "yyyy-MM"
CREATED = "yyyy-MM-dd HH:mm:ss"
STAMP_US = "yyyyMMdd_HHmmss_SSSSSS"
STAMP_DOT = "yyyyMMdd_HHmmss.SSSSSS"
STAMP_DASH = "yyyy-MM-dd_HH-mm-ss-SSSSSS"

#: How text that names a day begins.
DATED = r"^\s*\d{4}-\d{1,2}-\d{1,2}"

_EPOCH_NTZ = "TIMESTAMP_NTZ'1970-01-01 00:00:00'"


def local_date(text: Column) -> Column:
    """Calendar date written in an ISO timestamp, in the text's own offset.

    ``2024-02-29T23:30:00-03:00`` gives 2024-02-29: the offset is dropped
    rather than applied. Text that does not parse gives null.
    """
    return F.when(text.rlike(DATED), F.to_date(text.try_cast("TIMESTAMP_NTZ")))


def instant(text: Column) -> Column:
    """The instant of an ISO timestamp with offset (TIMESTAMP); null if unparsable.

    Date and time must both be there: a cast alone reads ``12:30`` as today at 12:30.
    """
    return F.when(text.rlike(DATED + r"[T ]\d{1,2}:\d{2}"), text.try_cast("TIMESTAMP"))


def utc_wallclock(ts: Column) -> Column:
    """A TIMESTAMP instant as zoneless UTC wall-clock time, whatever the session zone."""
    return F.timestamp_add("MICROSECOND", F.unix_micros(ts), F.expr(_EPOCH_NTZ))


def utc_minute(ts: Column) -> Column:
    """Instant truncated to its UTC minute, as TIMESTAMP_NTZ."""
    minute = F.floor(F.unix_micros(ts) / F.lit(60_000_000)) * F.lit(60_000_000)
    return F.timestamp_add("MICROSECOND", minute, F.expr(_EPOCH_NTZ))


def lookback_date(run_date: Column, days: int) -> Column:
    """``run_date`` minus ``days`` as yyyy-MM-dd text."""
    return F.date_format(F.date_sub(run_date, days), "yyyy-MM-dd")


def parse_created(text: Column) -> Column:
    """'yyyy-MM-dd HH:mm:ss' text as TIMESTAMP_NTZ, null when it does not parse."""
    shaped = text.rlike(r"^\d{4}-\d{2}-\d{2} \d{2}:\d{2}:\d{2}$")
    return F.when(shaped, text.try_cast("TIMESTAMP_NTZ"))
