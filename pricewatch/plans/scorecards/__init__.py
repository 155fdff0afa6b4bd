"""Compliance metrics for management reporting."""
