"""Structured Streaming versions of the batch jobs.

Each stream processes input files as they arrive, stores its checkpoint in the warehouse and writes
idempotently. Rerun it with the same output to resume from the checkpoint.
"""
