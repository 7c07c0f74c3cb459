"""Data quality reports on source data: column values, keys, referential integrity and rule violations."""
