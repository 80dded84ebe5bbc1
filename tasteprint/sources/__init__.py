"""Readers of the input tables and writers of the published topic table."""

from tasteprint.sources.catalog import read_catalog
from tasteprint.sources.history import history_quarantine, read_history, read_history_window
from tasteprint.sources.sinks import append_topics, read_published, replace_topics
from tasteprint.sources.topics import read_idf, read_topics

__all__ = [
    "append_topics",
    "history_quarantine",
    "read_catalog",
    "read_history",
    "read_history_window",
    "read_idf",
    "read_published",
    "read_topics",
    "replace_topics",
]
