"""Preparing raw logs for sharing: repeatable user samples and salted pseudonyms.

Both are pure functions of a user id, so every table is treated alike without a join:
a user's bucket (and digest) is the same wherever the id appears.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlens.functions.columns import salted_digest, user_bucket
from churnlens.sources.tables import RawLogs

TABLES = ("registrations", "launches", "video_actions", "uploads")


def keep_sampled_users(df: DataFrame, fraction: float, salt: str = "sample", column: str = "user_id") -> DataFrame:
    """Rows whose user's bucket is below ``fraction * 2^32``; NULL users are dropped."""
    limit = float(fraction) * 2 ** 32
    return df.filter(F.col(column).isNotNull() & (user_bucket(column, salt).cast("double") < F.lit(limit)))


def sample_users(logs: RawLogs, fraction: float = 0.1, salt: str = "sample") -> dict[str, DataFrame]:
    """The same repeatable share of users in all four logs, rows unchanged."""
    return {name: keep_sampled_users(getattr(logs, name), fraction, salt) for name in TABLES}


def pseudonymize(logs: RawLogs, salt: str = "pseudo") -> dict[str, DataFrame]:
    """All four logs with ``user_id`` (and ``author_id``) replaced by salted SHA-256 keys.

    Column order is kept; ``user_id`` becomes ``user_key`` and ``author_id``
    ``author_key``. The same id maps to the same key in every table and run.
    """
    out = {}
    for name in TABLES:
        df = getattr(logs, name)
        cols = []
        for c in df.columns:
            if c == "user_id":
                cols.append(salted_digest(c, salt).alias("user_key"))
            elif c == "author_id":
                cols.append(salted_digest(c, salt).alias("author_key"))
            else:
                cols.append(F.col(c))
        out[name] = df.select(*cols)
    return out


def write_tables(tables: dict[str, DataFrame], folder: str) -> None:
    """Write each table to ``<folder>/<name>.parquet``, replacing earlier copies."""
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(f"{folder.rstrip('/')}/{name}.parquet")


SAMPLED_REGISTRATIONS_SQL = """
SELECT * FROM registrations
WHERE CAST(('0x' || substr(md5('sample:' || CAST(user_id AS VARCHAR)), 1, 8)) AS UBIGINT) < 0.1 * 4294967296"""

PSEUDONYMIZED_ACTIONS_SQL = """
SELECT action_id, CASE WHEN user_id IS NOT NULL THEN sha256('pseudo:' || CAST(user_id AS VARCHAR)) END AS user_key,
       action_ts, action_type, page, video_id,
       CASE WHEN author_id IS NOT NULL THEN sha256('pseudo:' || CAST(author_id AS VARCHAR)) END AS author_key,
       watch_s, ingest_ts
FROM video_actions"""
