"""Reusable DataFrame transformations that the jobs are built from.

Data may be heavily skewed toward one listing, seller, product or file. To handle this, rows are
first aggregated to one per key and day. Window functions run on those aggregates (so each window
partition has at most one row per calendar day), and the results are joined back on key and day.
"""
