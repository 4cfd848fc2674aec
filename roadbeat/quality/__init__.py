"""Data quality checks for missing, malformed, duplicate, stale and late-arriving data in the feeds."""
