"""adpulse: Spark jobs for ad-event logs.

The package cleans raw JSON ad logs from a message topic, reports daily
active, new and retained devices with day-over-day change, keeps running
and windowed word counts, reduces key-value change logs to current state,
maintains relational and profile tables, tracks consumer offsets and
compacts small Parquet files.

Layout:

* ``sources``   -- readers for tables, topics, text folders and JDBC.
* ``functions`` -- column expressions (time labels, keys, text helpers).
* ``operators`` -- DataFrame -> DataFrame building blocks.
* ``plans``     -- named batch jobs that read a folder of tables.
* ``streaming`` -- Structured Streaming jobs built from the same operators.
"""

__version__ = "0.1.0"
