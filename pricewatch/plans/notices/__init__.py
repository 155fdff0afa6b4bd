"""Client notice generation and outcome tracking."""
