"""Marketplace price compliance and printed-ledger extraction on Apache Spark."""

__version__ = "0.1.0"
