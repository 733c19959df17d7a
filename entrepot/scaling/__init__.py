"""Skew-tolerant joins, window functions and grouped operations."""
