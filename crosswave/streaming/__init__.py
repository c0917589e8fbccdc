"""Structured Streaming versions of the batch jobs, for deliveries that are still arriving.

Schools report late, so no job uses a watermark and late data is never dropped. Every job checkpoints its progress
and can be stopped and restarted without losing or duplicating rows.
"""
