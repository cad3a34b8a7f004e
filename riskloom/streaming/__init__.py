"""Structured Streaming jobs that incrementally update stored results as files arrive.

Corrections can arrive months late and must still be applied, so there are no watermarks. For the
same reason, history is stored in partitioned Parquet rather than in an unbounded state store.
Final results are independent of arrival order, batching and restarts.
"""
