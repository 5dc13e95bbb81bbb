"""Test helpers: small tables, comparison utilities, and pure-Python reference implementations."""
