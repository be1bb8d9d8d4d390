"""An order lakehouse on Spark: change data capture, curation, marts, quality checks and reports."""

__version__ = "0.1.0"
