"""Test helpers: synthetic data, pure-Python reference implementations, and comparison utilities."""
