"""Market price analysis and comparisons against the price list."""
