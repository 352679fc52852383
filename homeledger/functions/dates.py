"""Calendar days that don't depend on the session's time zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_date(col: str | Column) -> Column:
    """The UTC date of a timestamp."""
    days = F.floor(F.unix_micros(col) / F.lit(86_400_000_000)).cast("int")
    return F.date_add(F.lit(dt.date(1970, 1, 1)), days)
