"""Streaming jobs that update tables incrementally.

They take the same arguments as the batch jobs, plus `arrivals`, which selects the stream mode. Each micro-batch
is committed to the store atomically, so a job can be stopped and restarted at any time.
"""
