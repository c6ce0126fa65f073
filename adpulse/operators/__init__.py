"""DataFrame-to-DataFrame operators.  Each takes and returns DataFrames and
leaves planning to Catalyst; table rows never pass through the driver
(only bounded metadata such as file lists does, in compaction)."""
