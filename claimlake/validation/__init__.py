"""Data contracts and validation of tables before they are published."""
