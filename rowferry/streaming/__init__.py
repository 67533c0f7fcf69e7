"""Restartable Structured Streaming versions of the jobs, with exactly-once semantics.

Each job processes the available data and returns, or keeps running if ``every`` is set; see ``runner``.
"""
