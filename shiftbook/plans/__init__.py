"""Batch jobs that ingest files, build attendance and maintain the stored tables."""
