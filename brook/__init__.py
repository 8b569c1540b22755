"""brook: Spark-native jobs for access logs, event streams, quotes, book feeds and topics.

The package is a set of plain functions over Spark DataFrames:

- ``brook.sources``   readers and writers (text, CSV, JSON, Parquet tables, topic archives)
- ``brook.functions`` column helpers (field splitting, time parsing, the Book message codec)
- ``brook.operators`` DataFrame -> DataFrame operators grouped by workload
- ``brook.streaming`` Structured Streaming runners, sinks and resumable jobs
- ``brook.plans``     ready-made reports that read named tables from a data folder

Every transformation is lazy and declarative so that Catalyst can prune columns, push filters
into the Parquet scan and pick join strategies from runtime statistics.
"""

__all__ = ["functions", "operators", "plans", "session", "sources", "streaming"]
