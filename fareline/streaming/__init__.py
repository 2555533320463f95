"""Structured Streaming jobs.

Each job stores its tables and checkpoint under one output directory. When restarted on that directory,
it resumes from the checkpoint with exactly-once semantics: a job either appends through Spark's
transactional file sink or overwrites partitions, which is idempotent when a micro-batch is replayed.
"""
