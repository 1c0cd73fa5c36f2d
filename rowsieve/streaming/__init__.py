"""Structured Streaming jobs over the order feed.

Each job exposes ``start``, which launches a query writing to a ``BatchStore``, and ``result``, which
reads the output committed so far. No job sets a watermark: duplicate and late messages must be
detected regardless of their delay, so state must never expire.
"""
