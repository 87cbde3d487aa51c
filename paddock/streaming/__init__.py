"""Structured Streaming versions of the ingest and series jobs.

Each job reads files as they land in a folder, keeps its progress in a checkpoint
folder and writes idempotently per micro-batch, so a restart after a stop resumes
without losing or repeating input.
"""
