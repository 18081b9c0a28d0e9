"""Runnable jobs. Each takes (spark, base_dir), where base_dir holds the input tables as
<name>.parquet, and returns the job's result as a DataFrame."""
