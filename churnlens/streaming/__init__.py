"""Continuous and incremental maintenance of the activity log, cohort and daily tables."""
