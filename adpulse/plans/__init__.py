"""Named batch jobs.  Each takes ``(spark, root)`` where ``root`` is a folder
holding the input tables as ``<name>.parquet``, and returns a DataFrame.
Reference SQL for DuckDB, where a job's result can be stated in SQL, sits
beside the job as a module constant ending in ``_SQL``."""
