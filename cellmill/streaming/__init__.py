"""Continuous ingestion with Structured Streaming.

Functions here return a configured ``DataStreamWriter``; the caller sets a trigger and calls
``start()``. No watermarks are used, so late data is never dropped, and results are independent of
micro-batch boundaries and restarts.
"""
