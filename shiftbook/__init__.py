"""Time and attendance on Spark: build attendance tables and reports from roster and badge files."""

__version__ = "0.1.0"
