"""Structured Streaming jobs: archive ingest, cell high-water marks and
running forecast verification.

Sinks are Parquet logs written from ``foreachBatch`` and tagged with the
micro-batch id. Each log is read through a view that is insensitive to a
micro-batch being written twice (a replay after a failure writes the same
rows again), so a restart from the checkpoint neither loses nor repeats
data in the result.
"""
