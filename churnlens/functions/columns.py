"""Built-in column expressions (no Python UDFs) used across the library."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

from churnlens.config import PERIOD_DAYS, PERIOD_START


def day_index(ts: Column | str, period_start: str = PERIOD_START) -> Column:
    """Whole days since the day before ``period_start``; ``period_start`` is day 1."""
    origin = dt.date.fromisoformat(period_start) - dt.timedelta(days=1)
    return F.datediff(F.to_date(F.col(ts) if isinstance(ts, str) else ts), F.lit(origin))


def period_bounds(period_start: str = PERIOD_START, days: int = PERIOD_DAYS) -> tuple[Column, Column]:
    """Timestamp literals ``[start, end)`` covering days 1..days.

    Filtering on the raw timestamp against these reaches the Parquet reader as a
    pushed filter, which a filter on the derived day index would not.
    """
    start = dt.date.fromisoformat(period_start)
    end = start + dt.timedelta(days=days)
    return (F.to_timestamp_ntz(F.lit(f"{start} 00:00:00")),
            F.to_timestamp_ntz(F.lit(f"{end} 00:00:00")))


def clean_label(c: Column | str) -> Column:
    """Text trimmed of surrounding white space and lower-cased; NULL stays NULL."""
    col = F.col(c) if isinstance(c, str) else c
    return F.lower(F.regexp_replace(col, r"^\s+|\s+$", ""))


def user_bucket(user_id: Column | str, salt: str) -> Column:
    """Unsigned integer from the first 8 hex digits of MD5(salt || ':' || user_id).

    A pure function of the id, so every table agrees on a user's bucket without a join.
    """
    uid = F.col(user_id) if isinstance(user_id, str) else user_id
    digest = F.md5(F.concat(F.lit(f"{salt}:"), uid.cast("string")))
    return F.conv(F.substring(digest, 1, 8), 16, 10).cast("bigint")


def salted_digest(value: Column | str, salt: str) -> Column:
    """Lower-case hex SHA-256 of salt || ':' || value; NULL stays NULL."""
    v = F.col(value) if isinstance(value, str) else value
    return F.when(v.isNotNull(), F.sha2(F.concat(F.lit(f"{salt}:"), v.cast("string")), 256))
