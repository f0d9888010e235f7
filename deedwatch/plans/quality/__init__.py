"""Data quality checks for requests, events, payloads and stored tables."""
