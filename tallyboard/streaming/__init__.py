"""Structured Streaming jobs that incrementally update tables as exports arrive.

Exports arrive weeks late and out of order. A watermark would drop these rows, and without one Spark's state store
would grow unbounded. Each job therefore keeps its state in its own date-partitioned Parquet tables, and a micro-batch
reads back only the affected partitions.
"""
