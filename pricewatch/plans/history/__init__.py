"""Jobs that load, repair and summarise the history tables."""
