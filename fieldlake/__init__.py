"""Clean, validate and load hierarchical field-survey exports with Apache Spark."""

__version__ = "0.1.0"
