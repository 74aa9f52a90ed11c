"""Reusable DataFrame operators: deduplication, flattening, keys, lookups, sinks."""
