"""Spark jobs for clickstream data: parsing, ordering, streaming and storage layout."""

__version__ = "0.1.0"
