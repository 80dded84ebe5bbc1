"""Structured Streaming jobs over history deliveries."""

__all__ = [
]
