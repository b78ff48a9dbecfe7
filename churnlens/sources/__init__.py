"""Reading raw logs, validating and cleaning them, and writing results."""
