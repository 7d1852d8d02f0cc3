"""Anomaly detection on 15-minute metrics, and data quality checks on the logs.

Events are always aggregated into slots before any window function runs. A series has 96 rows per
day regardless of traffic, so its window partition grows with the date range, not the event volume.
"""
