"""tidemark: clickstream, ad, log, sensor-stream and table-upkeep jobs on Spark.

Every job is a plain function over DataFrames (or a Structured Streaming query)
so that Catalyst plans the scans, joins and shuffles.  Subpackages:

* ``sources``   - readers and parsers for the raw tables (visit log, topic
  envelopes, server and traffic logs, files, databases).
* ``functions`` - column expressions (id lists, Java-compatible splitting and
  hashing, share remarks, JSON helpers).
* ``operators`` - reusable relational operators (top-n, interval and as-of
  joins, skew-safe running aggregates, event-time windows, versioned cells,
  table merges).
* ``plans``     - the reports and jobs themselves, each a function of
  ``(spark, tables_dir)`` returning a DataFrame.
* ``streaming`` - Structured Streaming jobs with checkpoints and idempotent
  sinks.
"""

__all__ = ["session"]
