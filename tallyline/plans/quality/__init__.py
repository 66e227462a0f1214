"""Data quality issues in the feeds and their impact on billing."""
