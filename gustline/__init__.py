"""Wind farm telemetry on Spark: from raw CSV files to validated tables, reports and models."""

__version__ = "0.1.0"
