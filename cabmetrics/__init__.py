"""Trip analytics on Spark.

Incremental, validated, insert-only loading of trip records into a
day-partitioned raw table; a staging model with calendar, speed and fare
features; an hourly summary mart and a z-score feature mart; a distributed
Isolation Forest with path-dependent TreeSHAP explanations; and dashboard
reports.  Every step is a function from DataFrames to a DataFrame, so the
whole chain is one logical plan that Catalyst optimises.

Sub-packages:

``functions``  Column expressions (calendar parts, speed, rounding, z-scores).
``sources``    Scans, the CSV hand-off, extract-file parsing, table writers.
``operators``  Filters, deduplication, quality checks, merge, sampling,
               statistics, the isolation forest and TreeSHAP.
``plans``      The jobs: ingest, backfill, marts, detection and reports.
``streaming``  Structured Streaming versions of the load and the summary.
``jobs``       One callable per named query, taking ``(spark, tables_dir)``.
"""

__version__ = "0.1.0"
