"""Spark runtime utilities shared by all jobs: sessions, file access, sizing and scratch storage."""
