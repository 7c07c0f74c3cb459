"""Warehouse tables and the batch jobs that build, correct, scale up and query them."""
