"""Datasets derived from payloads: owners, buildings, ownership history and related units."""
