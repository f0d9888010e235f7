"""Sync a local replica of a property register and detect drift from the master register."""

__version__ = "0.1.0"
