"""Reporting, validation and bulk editing of an archive catalogue on Spark."""

__version__ = "0.1.0"
