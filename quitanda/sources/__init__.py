"""Data sources and sinks: source tables, job outputs and scratch storage."""
