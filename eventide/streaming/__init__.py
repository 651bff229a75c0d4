"""Structured Streaming jobs: replayed and live sources, keyed and chunked sinks,
and the stateful ad, click and text jobs built on them."""
