"""Daily building energy consumption reporting with data quality checks, built on PySpark."""

__version__ = "0.1.0"
