"""Reusable DataFrame operators: merges, dedup, ranking, history, sinks."""
