"""Schemas, readers and writers. Every location is a Hadoop path: local, HDFS or an object store."""
