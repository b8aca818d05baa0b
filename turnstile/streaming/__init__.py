"""Continuous ingest of swipe rows with Structured Streaming."""

from turnstile.streaming.ingest import SwipeStreamStore, run_swipe_stream

__all__ = ["SwipeStreamStore", "run_swipe_stream"]
