"""Structured Streaming versions of the order, receipt and customer feeds.

Each job reads a table as a stream of Parquet files, keeps its running state
in Spark's state store under a checkpoint folder, and writes its result to a
sink table; run again with the same folder, it resumes where it stopped and
neither loses nor double-counts rows.
"""
