"""Source system monitoring: latency, failures and load."""
