"""Data quality checks for the feed and the tables that reports depend on."""
