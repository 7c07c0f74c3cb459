"""Structured Streaming jobs that keep tables current between full refreshes."""
