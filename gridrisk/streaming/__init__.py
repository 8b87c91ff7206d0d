"""Structured Streaming jobs that process new files in the source folders.

Late reports and corrections are always accepted, so no job sets a watermark. Fixed-size state per
node is kept in Spark's state store. State that grows with history is kept in stored tables,
partitioned so that a batch reads and rewrites only the affected partitions.
"""
