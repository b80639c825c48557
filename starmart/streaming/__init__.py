"""Structured Streaming jobs that incrementally update the staging, warehouse and aggregate tables.

Each job stores its checkpoint in its target folder. When restarted on the same target, it resumes from that
checkpoint without losing or duplicating rows.
"""
