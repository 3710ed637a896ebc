"""Batch jobs that read and write tables. All paths are passed as arguments."""
