"""Change feed ingestion, serving and auditing."""
