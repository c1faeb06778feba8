"""Job entry points: each takes ``(spark, source_dir)`` plus optional parameters
and returns the job's result DataFrame."""
