"""docland: incremental landing of nested documents into flat tables on Spark.

Subpackages: ``operators`` (flattening, incremental selection, latest
versions), ``sources`` and ``sinks`` (document scans, control tables, file
and JDBC tables), ``functions`` (column expressions), ``plans`` (ready-made
jobs over the document tables) and ``streaming`` (Structured Streaming jobs).
"""
