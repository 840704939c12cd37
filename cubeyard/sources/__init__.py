"""Data I/O: declared schemas, the store, file directories and published tables."""
