"""Scalable query plan patterns: size-aware joins, partitioned windows and staged results."""
