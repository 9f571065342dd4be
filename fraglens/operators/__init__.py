"""Reusable table operators: null-safe joins, first and latest per key, win shares,
ranking, key-set differences, and helpers for iterative jobs."""
