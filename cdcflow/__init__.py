"""Change data capture (CDC) pipelines on Spark that turn typed change feeds into flattened catalog tables."""

__version__ = "0.1.0"
