"""Document update, enrichment and reporting jobs."""
