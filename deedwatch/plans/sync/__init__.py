"""End-to-end sync jobs: landing, initial load, scheduled runs and health metrics."""
