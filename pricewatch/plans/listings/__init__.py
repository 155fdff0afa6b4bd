"""Listing lifecycle jobs: online periods, violations, resolutions and recurrences."""
