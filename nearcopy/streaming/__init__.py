"""Structured Streaming: keep a near-duplicate pair index current as lines land."""

__all__ = []
