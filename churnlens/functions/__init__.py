"""Column expressions shared by the jobs: calendar days, text cleaning, user buckets."""

from churnlens.functions.columns import (
    clean_label,
    day_index,
    period_bounds,
    salted_digest,
    user_bucket,
)

__all__ = ["clean_label", "day_index", "period_bounds", "salted_digest", "user_bucket"]
