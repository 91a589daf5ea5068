"""Change-data-capture and log ingestion jobs on Spark DataFrames and Structured Streaming."""

__version__ = "0.1.0"
