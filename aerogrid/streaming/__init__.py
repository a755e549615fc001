"""Incremental jobs built on Structured Streaming.

Each job takes a streaming DataFrame, a target and a checkpoint directory, and returns the started
query. Results are independent of arrival order, micro-batch boundaries and restarts.
"""
