"""kiln: everyday data-engineering jobs expressed as Spark DataFrame plans.

Sub-packages:

* ``kiln.sources``   - readers and writers (Parquet, CSV, JSON, text, JDBC, reports).
* ``kiln.functions`` - column expressions: null tokens, numeric and date parsing,
  labels, maps and arrays, event message encoding.
* ``kiln.operators`` - DataFrame-to-DataFrame operators: cleaning, quality
  checks, aggregates, windows, event analytics, logs, word lists, table
  maintenance and HTML extraction.
* ``kiln.streaming`` - Structured Streaming jobs: outbox publishing, event
  ingestion with de-duplication and quarantine, incremental rollups.
* ``kiln.plans``     - complete jobs over named tables, each a function of
  ``(spark, base_dir)`` that reads ``<base_dir>/<table>.parquet``.
"""

__version__ = "0.1.0"
