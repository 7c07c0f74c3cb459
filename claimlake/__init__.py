"""Healthcare billing pipeline on Spark that builds validated tables, marts and reports from raw extracts."""

__version__ = "0.1.0"
