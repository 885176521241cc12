"""Streaming jobs that incrementally update stored results.

Late data is never dropped, so there are no watermarks. Each result equals the batch result over
all rows received so far, regardless of arrival order, micro-batch boundaries and restarts.
"""
