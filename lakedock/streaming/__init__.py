"""Structured Streaming jobs that process incoming files and rows.

Each ``start_*`` function returns the running query. Queries checkpoint their progress and write
idempotently, so they can be stopped and restarted at any point. None uses a watermark, so late
rows are never dropped.
"""
