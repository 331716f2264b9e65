"""Load, validate and analyse basketball game logs on Apache Spark."""

__version__ = "0.1.0"
