"""Batch jobs that read input paths and write outputs. Rerunning a job overwrites its previous output."""
