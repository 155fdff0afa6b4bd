"""Plain Parquet storage that stays consistent when a job is interrupted and restarted."""
