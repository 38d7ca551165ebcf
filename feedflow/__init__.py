"""feedflow: JSON feed ingestion and analysis on Spark DataFrames.

Recorded or live API responses and topic records go in; parsed, stamped,
deduplicated tables, topic records, search-index documents and relational
rows come out.  Every transform is a ``DataFrame -> DataFrame`` function, so
batch jobs and Structured Streaming queries share one implementation.
"""

__all__ = ["functions", "operators", "plans", "sinks", "sources", "streaming"]
