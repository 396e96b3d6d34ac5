"""Container-terminal analytics on Spark: builds throughput and dwell-time marts from source extracts."""

__version__ = "0.1.0"
