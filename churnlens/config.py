"""Calendar, event vocabulary and defaults shared by every job."""

from __future__ import annotations

# Day 1 of the observed period; a timestamp's day is its date minus the day before.
PERIOD_START = "2025-03-01"
# Number of observed days.
PERIOD_DAYS = 30

# Event types of the activity log, in column order: app starts, uploads, then the
# six video action types a client may report.
ACTION_TYPES = ("play", "like", "follow", "share", "comment", "report")
EVENT_TYPES = ("launch", "upload") + ACTION_TYPES

# Sliding-window defaults: feature window, label horizon, cutoffs and validation cutoff.
WINDOW = 14
HORIZON = 7
CUTOFFS = (14, 15, 16, 23, 30)
TRAIN_CUTOFFS = (14, 15, 16)
VALIDATION_CUTOFF = 23
SCORING_CUTOFF = 30
# Users with at most this tenure at a cutoff are "recent" and get their own models.
MAX_RECENT_TENURE = 5

# Quarantine reasons, in the order rules are applied.
REJECT_REASONS = ("duplicate", "null_user", "null_time", "out_of_period", "bad_type", "bad_value")
