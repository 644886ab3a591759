"""Structured Streaming versions of the jobs that need lower latency than the nightly batch.

Carriers and mobile devices upload data days late and late rows must not be dropped, so there are no watermarks.
State that scales with the data would therefore grow unbounded in the executors' state stores. It is kept in stored
tables instead, and each micro-batch runs as a regular Spark job that pre-aggregates and splits hot keys.

Spark replays an incomplete micro-batch with the same batch ID and files. Every sink here is idempotent: each batch
is written to its own location, so a replay overwrites that batch and no rows are lost or double-counted.
"""
