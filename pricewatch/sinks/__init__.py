"""Idempotent writers for reports, workbooks, the outbox and the ledger."""
