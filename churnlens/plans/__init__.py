"""End-to-end plans: from a folder of raw logs to results, and the training jobs."""
