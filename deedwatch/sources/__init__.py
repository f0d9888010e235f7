"""Data sources and sinks: landed tables, the store, extracts and remote systems."""
