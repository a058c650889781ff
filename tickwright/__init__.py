"""tickwright: Spark jobs that ingest and maintain daily market-data tables.

The package turns landed API responses, bulk CSV files and correction feeds
into typed tables, and writes them by append, replace, keyed upsert,
day-partitioned load or per-key CSV export, in batch or with Structured
Streaming.  Every operator takes and returns DataFrames; the core work runs
in the JVM (JSON parsing, joins, windows, aggregation, writes).
"""

__all__ = ["schemas", "storage"]
