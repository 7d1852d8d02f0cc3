"""Idempotent batch jobs that read the input folder and write to a warehouse."""
