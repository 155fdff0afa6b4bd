"""Structured Streaming jobs that incrementally update tables as files arrive.

Each job processes the available files, returns its output table and stops. When restarted with the
same ``out_dir``, it resumes from its checkpoint. Late rows are never dropped, and replaying a batch
after an interruption is idempotent.
"""
