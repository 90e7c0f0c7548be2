"""Reusable DataFrame operators: deduplication, skew-safe joins, checks, sketches and graphs."""
