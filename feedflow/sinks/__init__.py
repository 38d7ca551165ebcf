"""Sinks: topics, search index, relational and document tables."""
