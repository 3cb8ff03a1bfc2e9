"""Streaming queries that update tables incrementally as input arrives.

Input can arrive days late and must not be dropped, so no stream uses a watermark. State that would
grow without bound is kept in a partitioned table, and each micro-batch reads only the partitions it
needs. Spark's state store holds only aggregates that stay small.
"""
