"""Calendar arithmetic on UTC instants, independent of the session time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

_MICROS_PER_DAY = 86_400_000_000


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar day of an instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_micros(col) / F.lit(_MICROS_PER_DAY)).cast("int"))


def utc_midnight(day: Column | str) -> Column:
    """The instant at which a calendar day starts in UTC."""
    col = F.col(day) if isinstance(day, str) else day
    return F.timestamp_micros(F.unix_date(col).cast("long") * F.lit(_MICROS_PER_DAY))


def as_utc(text: str) -> dt.datetime:
    """An ISO time as an aware datetime; text without a zone is read as UTC."""
    value = dt.datetime.fromisoformat(text.replace("Z", "+00:00"))
    return value if value.tzinfo else value.replace(tzinfo=dt.timezone.utc)


def parse_instant(text: str) -> Column:
    """A literal instant from ISO text; text without a zone is read as UTC."""
    has_zone = text.endswith("Z") or text[-6:-5] in "+-" and text[-3:-2] == ":"
    return F.lit(text if has_zone else f"{text}+00:00").cast("timestamp")
