"""Batch jobs.

Each takes ``(spark, data_dir)`` and returns its result as a DataFrame. Jobs that write output also
take an ``out_dir``; if it is omitted, they do a trial run that writes to a new scratch folder.
"""
